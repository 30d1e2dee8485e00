"""Cheapest repair of conversations whose turns are damaged, by tables of precomputed blocks.

A sound conversation may begin with a system turn and then alternates user and assistant, ending with
the assistant. Turns can be kept, given the other role, deleted, or inserted without text (see
:data:`COSTS`); blank and repeated turns must go, and a turn that breaks off costs extra if it stays.

Read from its end, a conversation changes a vector: the cost of repairing the rest, for each kind of
turn that may come before it. Without their common minimum only a few such vectors exist, and a turn
matters only by its role and fault. So the step over every possible block of :data:`BLOCK` turns is
worked out once (the Four-Russians method), and a conversation is read block by block with one lookup
each. The edits are then read off from the front: each block's inner vectors are worked out again from
its end, and the first edit in the order of :data:`EDITS` that keeps the cost least is taken.

A conversation is cut into pieces by turn numbers. For one of several pieces, the step over the whole
piece is taken for all vectors; these steps are chained, so all pieces are repaired side by side.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .storage import stored

#: Edits in the order that settles ties: delete, insert, keep, change the role.
EDITS = "DIKR"
COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
BROKEN_OFF = 5
BLOCK = 4
PIECE_TURNS = 4096
BLANKS = " \t\n\v\f\r"
NEVER = 10 ** 6
#: Before any turn, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that a user or assistant turn must be after each of these, by the first letter of its role.
DUE = {START: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}
ROLES = {"u": "user", "a": "assistant"}
INITIALS = "sua"
#: Symbols of turns: the place of the first letter in INITIALS (3: another), 4 more if broken off; then these two.
MUST_GO, NO_TURN, SYMBOLS = 8, 9, 10


def kept(state: int, initial: int) -> int | None:
    """The state after a turn that is kept, or None if it may not stand here."""
    if state == START and initial == 0:
        return SYSTEM
    letter, after = DUE[state]
    return after if initial < 3 and INITIALS[initial] == letter else None


def with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs if turns may also be inserted first."""
    for _ in range(3):
        costs = [min(c, COSTS["I"] + costs[DUE[s][1]]) for s, c in enumerate(costs)]
    return tuple(costs)


def choices(after: tuple[int, ...], symbol: int, state: int) -> list[tuple[int, str, int]]:
    """Edits of a turn in the order of ties: total cost, edit and next state."""
    out = [(COSTS["D"] + after[state], "D", state)]
    if symbol != MUST_GO:
        extra = BROKEN_OFF * (symbol >= 4)
        if (to := kept(state, symbol % 4)) is not None:
            out.append((COSTS["K"] + extra + after[to], "K", to))
        out.append((COSTS["R"] + extra + after[DUE[state][1]], "R", DUE[state][1]))
    return out


def before(after: tuple[int, ...], symbol: int) -> tuple[int, ...]:
    """Costs before a turn, from those after it."""
    return after if symbol == NO_TURN else with_inserts([min(choices(after, symbol, s))[0] for s in range(4)])


class Tables:
    """All vectors of costs with their steps over single turns and blocks; vector 0 is the end."""

    def __init__(self):
        self.vectors = [with_inserts([0, NEVER, NEVER, 0])]
        step, added = [], []
        for v in self.vectors:  # grows until no new vector turns up
            row = [before(v, x) for x in range(SYMBOLS)]
            lows = [min(r) for r in row]
            row = [tuple(c - low for c in r) for r, low in zip(row, lows)]
            self.vectors += [r for r in dict.fromkeys(row) if r not in self.vectors]
            step.append([self.vectors.index(r) for r in row])
            added.append(lows)
        self.step = np.array(step)
        block, cost = self.step, np.array(added)
        for _ in range(BLOCK - 1):  # one more turn in front of the block
            cost = (cost[:, None, :] + np.array(added)[block].transpose(0, 2, 1)).reshape(len(step), -1)
            block = self.step[block].transpose(0, 2, 1).reshape(len(step), -1)
        self.block, self.block_cost = block, cost
        self.moves = [[[self._move(v, x, s) for s in range(4)] for x in range(SYMBOLS)] for v in self.vectors]
        self.last = [self._finish(s) for s in range(4)]

    def _move(self, after, symbol, state):
        """Edits up to and including a turn, and the state after it."""
        if symbol == NO_TURN:
            return "", state
        costs, edits = before(after, symbol), ""
        while True:
            best = {edit: to for cost, edit, to in choices(after, symbol, state) if cost == costs[state]}
            if costs[state] == COSTS["I"] + costs[DUE[state][1]]:
                best["I"] = DUE[state][1]
            edit = next(e for e in EDITS if e in best)
            edits, state = edits + edit, best[edit]
            if edit != "I":
                return edits, state

    def _finish(self, state):
        """Inserts after the last turn."""
        edits = ""
        while state not in (START, ASSISTANT):
            edits, state = edits + "I", DUE[state][1]
        return edits

    def read_back(self, symbols: bytes, vectors) -> tuple[list, list]:
        """Read turns from the end for the given vectors: per block its number, and the vectors around it."""
        padded = bytes([NO_TURN] * (-len(symbols) % BLOCK)) + symbols
        blocks = (np.frombuffer(padded, np.uint8).reshape(-1, BLOCK) @ (SYMBOLS ** np.arange(BLOCK)[::-1])).tolist()
        around = [vectors]
        for b in reversed(blocks):
            around.append(self.block[around[-1], b])
        return padded, around[::-1]

    def edits(self, symbols: bytes, vector: int, state: int) -> tuple[str, int]:
        """The edits of a piece that ends at ``vector`` and begins in ``state``, and the state after it."""
        padded, around = self.read_back(symbols, vector)
        out = []
        for k, end in enumerate(around[1:]):
            turns = padded[k * BLOCK:(k + 1) * BLOCK]
            inner = [end]
            for x in turns[:0:-1]:
                inner.append(self.step[inner[-1], x])
            for x, after in zip(turns, reversed(inner)):
                edits, state = self.moves[after][x][state]
                out.append(edits)
        return "".join(out), state


@cache
def tables() -> Tables:
    """Built once per process."""
    return Tables()


def faults(turns: list[dict]) -> tuple[bytes, list[int]]:
    """The symbols of turns in order, and how many are blank, repeated and broken off."""
    symbols, counts, seen = bytearray(), [0, 0, 0], set()
    for t in turns:
        text, said = t["text"].rstrip(BLANKS), (t["role"], t["text"])
        if not text.strip(BLANKS):
            fault = 0
        elif t["again"] or said in seen:
            fault = 1
        else:
            fault = 2 if text[-1] not in ".!?" else None
        seen.add(said)
        place = INITIALS.find(t["role"][:1]) if t["role"] else 3
        symbols.append(MUST_GO if fault in (0, 1) else (place if place >= 0 else 3) + 4 * (fault == 2))
        if fault is not None:
            counts[fault] += 1
    return bytes(symbols), counts


def repaired(turns: list[dict], edits: str, state: int) -> list[dict]:
    """The turns after the edits; a changed or inserted turn gets the role that is due."""
    out, rest = [], iter(turns)
    for edit in edits:
        turn = {"role": "", "text": ""} if edit == "I" else next(rest)
        if edit == "D":
            continue
        role = turn["role"] if edit == "K" else ROLES[DUE[state][0]]
        state = kept(state, INITIALS.index(role[0]))
        out.append({"role": role, "text": turn["text"]})
    return out


PIECE = ("conv_id long, piece long, turns array<struct<role: string, text: string>>, edits string, cost long, blank long, "
         "duplicate long, truncated long, illegal long, first_role string, last_role string, lowest long, highest long, numbers long")


def _repair(batches):
    table, schema = tables(), None
    for batch in batches:
        out = []
        for conv_id, piece, turns, vector, state, ends in zip(*(c.to_pylist() for c in batch.columns)):
            symbols, (blank, duplicate, truncated) = faults(turns)
            edits, after = table.edits(symbols, vector, state)
            edits += table.last[after] if ends else ""
            kept_turns = (x for x, e in zip(symbols, edits.replace("I", "")) if e != "D")
            letters = [t["role"][:1] for t in turns]
            numbers = {t["turn"] for t in turns} - {None}
            out.append((conv_id, piece, repaired(turns, edits, state), edits,
                        sum(COSTS[e] for e in edits) + BROKEN_OFF * sum(x >= 4 for x in kept_turns), blank, duplicate, truncated,
                        sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:])), letters[0], letters[-1],
                        min(numbers, default=None), max(numbers, default=None), len(numbers)))
        if out:
            schema = schema or _arrow_schema()
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)


def _arrow_schema() -> pa.Schema:
    turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    kinds = {"turns": turn, **dict.fromkeys(["edits", "first_role", "last_role"], pa.string())}
    names = ["conv_id", "piece", "turns", "edits", "cost", "blank", "duplicate", "truncated", "illegal",
             "first_role", "last_role", "lowest", "highest", "numbers"]
    return pa.schema([(n, kinds.get(n, pa.int64())) for n in names])


def _whole_steps(batches):
    """For each piece and every vector at its end: the vector before it, and the state after it for each one before."""
    table = tables()
    for batch in batches:
        rows = []
        for conv_id, piece, turns in zip(*(c.to_pylist() for c in batch.columns)):
            symbols, _ = faults(turns)
            every = np.arange(len(table.vectors))
            rows.append({"conv_id": conv_id, "piece": piece, "back": table.read_back(symbols, every)[1][0].tolist(),
                         "forth": [table.edits(symbols, v, s)[1] for v in every for s in range(4)]})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("conv_id", pa.int64()), ("piece", pa.int64()),
                                                          ("back", pa.list_(pa.int64())), ("forth", pa.list_(pa.int64()))]))


def _chain(steps):
    """Vector after and state before each piece of one conversation."""
    steps = steps.sort_values("piece", na_position="first")
    vectors = [0]
    for back in steps["back"].iloc[:0:-1]:
        vectors.append(int(back[vectors[-1]]))
    vectors, states = vectors[::-1], [START]
    for vector, forth in zip(vectors, steps["forth"].iloc[:-1]):
        states.append(int(forth[4 * vector + states[-1]]))
    return steps[["conv_id", "piece"]].assign(vector=vectors, state=states, ends=[False] * (len(steps) - 1) + [True])


def repair_conversations(turns: DataFrame, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """Repair all conversations of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) at the least cost.

    One row per conversation and ``piece`` of it (``piece_turns`` consecutive turn numbers): the repaired
    ``turns``, the ``edits`` as letters, their ``cost``, the number of ``blank``, ``duplicate`` and
    ``truncated`` turns by their first fault, the ``illegal`` changes of role inside the piece, its first
    and last letter of a role, and its lowest, highest and number of turn numbers.

    Turns are taken by turn number, those without one first and those with equal ones by role and text.
    A null role or text is read as empty; rows with a null ``conv_id`` are one conversation; repeated rows
    are repeated turns. Turns without a number are one piece. Further columns are ignored.
    """
    ship_package(turns.sparkSession)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")),
                        F.floor(F.col("turn") / piece_turns).alias("piece"))
    piece = F.coalesce("piece", F.lit(-1 << 62))
    cut = stored(rows.groupBy("conv_id").agg(F.min(piece).alias("low"), F.max(piece).alias("high")).where("low < high"), "cut")
    several = not cut.isEmpty()
    again = F.lit(False)
    if several:  # texts that an earlier piece of the conversation already has
        said = F.sha2(F.concat_ws("\n", "role", "text"), 256)
        rows = rows.withColumn("said", said)
        first = (rows.join(cut.select(F.col("conv_id").alias("c")), F.col("conv_id").eqNullSafe(F.col("c")), "left_semi")
                 .groupBy(F.col("conv_id").alias("c"), F.col("said").alias("s")).agg(F.min(piece).alias("first")))
        rows = rows.join(first, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("said") == F.col("s")), "left")
        again = F.coalesce(piece > F.col("first"), F.lit(False))
    pieces = (rows.groupBy("conv_id", "piece")
              .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", again.alias("again")))).alias("turns")))
    at = [F.lit(0).alias("vector"), F.lit(START).alias("state"), F.lit(True).alias("ends")]
    if several:
        pieces = stored(pieces, "pieces")
        steps = (pieces.join(cut.select(F.col("conv_id").alias("c")), F.col("conv_id").eqNullSafe(F.col("c")), "left_semi")
                 .mapInArrow(_whole_steps, "conv_id long, piece long, back array<long>, forth array<long>"))
        ends = steps.groupBy("conv_id").applyInPandas(_chain, "conv_id long, piece long, vector int, state int, ends boolean")
        ends = ends.select(F.col("conv_id").alias("c"), F.col("piece").alias("p"), "vector", "state", "ends")
        pieces = pieces.join(ends, F.col("conv_id").eqNullSafe(F.col("c")) & F.col("piece").eqNullSafe(F.col("p")), "left")
        at = [F.coalesce(F.col(n), d).alias(n) for n, d in (("vector", F.lit(0)), ("state", F.lit(START)), ("ends", F.lit(True)))]
    return pieces.select("conv_id", "piece", "turns", *at).mapInArrow(_repair, PIECE)


def _between_pieces(pieces: Column) -> Column:
    """Illegal changes of role from one piece to the next."""
    rest = F.size(pieces) - 1
    borders = F.zip_with(F.slice(pieces, F.lit(1), rest), F.slice(pieces, F.lit(2), rest),
                         lambda a, b: F.concat(a["last_role"], b["first_role"]))
    return F.size(F.filter(borders, lambda x: ~x.isin("su", "ua", "au")))


def repair_report(repaired_pieces: DataFrame) -> DataFrame:
    """One row per conversation from the result of :func:`repair_conversations`: its faults, gaps in its turn
    numbers, the cost and edits of the repair, and a digest of the repaired turns."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    piece = F.struct("piece", "edits", lines.alias("lines"), "first_role", "last_role")
    whole = repaired_pieces.groupBy("conv_id").agg(
        F.coalesce(F.max("highest") - F.min("lowest") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"),
        *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")),
        F.sort_array(F.collect_list(piece)).alias("pieces"))
    text = F.array_join(F.filter(F.col("pieces.lines"), lambda x: x != ""), "\n")
    return whole.select("conv_id", "gaps", "blank", "duplicate", "truncated",
                        (F.col("illegal") + _between_pieces(F.col("pieces"))).alias("illegal"), "cost",
                        F.array_join("pieces.edits", "").alias("audit"), F.sha2(text, 256).alias("repaired_sha256"))
