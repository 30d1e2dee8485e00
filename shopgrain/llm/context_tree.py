"""Score texts with a context-tree-weighting model over bytes, and with a word-frequency baseline.

Each byte is predicted bit by bit: a path through a binary tree of its leading bits. For every
such bit and every context (the last 0 to ``DEPTH`` bytes) a Krichevsky-Trofimov estimate is made
from the counts of all training texts, and context-tree weighting mixes the estimates of all depths
by how well each codes the training texts. A text's code length is the sum over its bytes and an
end mark (byte 0).

Every context of the training texts counts, however rare. A byte with the ``DEPTH`` bytes before it (a
gram) always has the same probability, so each distinct gram is weighed once, in a table: contexts that
share their last ``GROUP`` bytes are weighed together, shorter ones on the driver. The most frequent grams
are sent to the tasks that score texts, and the others are joined.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .storage import stored
from .words import BASE, LOWER, MASK, find_words, slices, text_bytes

DEPTH = 5
GROUP = 3
#: A task weighs whole groups, about so many grams at a time.
HELD_GRAMS = 1 << 18
#: So many of the most frequent grams are sent to the tasks; the others are joined.
HEAD_GRAMS = 1 << 21
#: So many of the most frequent words are sent to the tasks; the counts of others are joined.
HEAD_WORDS = 1 << 19
#: A task adds up its counts whenever it holds this many.
HELD_COUNTS = 1 << 23
END_WORD = 0


def padded(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased texts, each after ``DEPTH`` zero bytes and before one; and where each begins."""
    n = len(at) - 1
    begin = at[:-1] + DEPTH + (DEPTH + 1) * np.arange(n)
    out = np.zeros(len(data) + n * (DEPTH + 1), np.uint8)
    out[np.arange(len(data)) + np.repeat(begin - at[:-1], np.diff(at))] = LOWER[data]
    return out, begin


def text_grams(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each byte of each text and its end mark, that byte (lowest) and the ``DEPTH`` bytes before it."""
    text, begin = padded(data, at)
    gram = np.zeros(len(text), np.uint64)
    for j in range(DEPTH + 1):
        gram[j:] |= text[:len(text) - j].astype(np.uint64) << np.uint64(8 * j)
    inside = np.ones(len(text), bool)
    for j in range(1, DEPTH + 1):
        inside[begin - j] = False
    return gram[inside]


def add_up(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and their total counts (1 for each key by default)."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    if counts is None:
        return keys[begins], np.diff(np.concatenate([begins, [len(keys)]]))
    return keys[begins], np.add.reduceat(counts, begins) if len(keys) else counts


def count_text(batches):
    """Words (kind 0) and grams (kind 1) added up per task: ``n`` in training texts, ``uses`` in all."""
    held: list[list] = [[], [], []]  # words, grams of training texts, grams of held-out texts

    def total(kind):
        held[kind] = [add_up(*(np.concatenate(x) for x in zip(*held[kind])))] if held[kind] else []
        return held[kind]
    for batch in batches:
        for out in (False, True):
            for part in slices(batch.filter(pc.equal(batch.column("held_out"), out))):
                data, at = text_bytes(part.column("text"))
                if not out:
                    words = find_words(data, at).hash
                    held[0].append(add_up(np.concatenate([words, np.full(len(at) - 1, END_WORD, np.uint64)])))
                held[1 + out].append(add_up(text_grams(data, at)))
                for kind in range(3):
                    if sum(len(k) for k, _ in held[kind]) > HELD_COUNTS:
                        total(kind)
    for kind in range(3):
        for keys, counts in total(kind):
            for i in range(0, len(keys), 100_000):
                k, uses = keys[i:i + 100_000], counts[i:i + 100_000].astype(np.int64)
                yield pa.record_batch([pa.array(np.full(len(k), min(kind, 1), np.int8)), pa.array(k.view(np.int64)),
                                       pa.array(uses * (kind < 2)), pa.array(uses)], names=["kind", "key", "n", "uses"])


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, shifted by eight so that it also holds for small numbers."""
    y, shift = x + 8, np.zeros_like(x)
    for k in range(8):
        shift += np.log(x + k)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) - shift


def kt_log(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def gram_nodes(grams: np.ndarray) -> list[np.ndarray]:
    """The eight nodes of each gram: its context, and above a lowest byte with a one before the leading bits."""
    return [grams & np.uint64(MASK - 255) | (grams & np.uint64(255) | np.uint64(256)) >> np.uint64(8 - k) for k in range(8)]


def climb(level: list[np.ndarray], depth: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Shorten contexts to ``depth`` bytes: each node's place, and the new nodes with the sums of the other columns."""
    nodes, place = np.unique(level[0] & np.uint64((1 << 8 * (depth + 1)) - 1), return_inverse=True)
    return place, [nodes, *(np.bincount(place, x, len(nodes)) for x in level[1:])]


def weigh(zeros: np.ndarray, ones: np.ndarray, coded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weighted log probability of nodes whose longer contexts give ``coded``, and their own estimate's share."""
    whole = kt_log(zeros, ones)
    both = np.logaddexp(whole, coded)
    return both - np.log(2), np.exp(whole - both)


def descend(above: np.ndarray, zeros: np.ndarray, ones: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Rows: probability of a one if no longer context is known, the part mixed so far, and the weight left."""
    one, mixed, left = above
    kt, seen = (ones + 0.5) / (zeros + ones + 1), zeros + ones > 0
    share = np.where(seen, share, 0)
    return np.stack([np.where(seen, mixed + left * kt, one), mixed + left * share * kt, left * (1 - share)])


def weigh_group(grams: np.ndarray, n: np.ndarray):
    """Nodes of whole groups from ``DEPTH`` up to ``GROUP`` bytes: places, columns and shares, the longest first."""
    nodes, place = np.unique(np.concatenate(gram_nodes(grams)), return_inverse=True)
    bits = np.concatenate([grams >> np.uint64(7 - k) & np.uint64(1) for k in range(8)]).astype(bool)
    n = np.tile(n, 8).astype(np.float64)
    zeros, ones = (np.bincount(place, n * b, len(nodes)) for b in (~bits, bits))
    level = [nodes, zeros, ones, kt_log(zeros, ones)]
    levels = [(place, level, np.ones(len(nodes)))]
    for depth in range(DEPTH - 1, GROUP - 1, -1):
        place, level = climb(level, depth)
        level[3], share = weigh(*level[1:])
        levels.append((place, level, share))
    return levels, bits


def whole_groups(batches):
    """Grams and their counts in runs that hold all of a group; the rows come sorted by group."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= HELD_GRAMS:
            run = pa.Table.from_batches(held).combine_chunks()
            group = run["key"].to_numpy() >> 8 & (1 << 8 * GROUP) - 1
            cut = int(np.argmax(group == group[-1]))
            if cut:
                yield run.slice(0, cut)
            held, rows = run.slice(cut).to_batches(), run.num_rows - cut
    if rows:
        yield pa.Table.from_batches(held)


def short_contexts(batches):
    """What the groups give to the nodes of contexts one byte shorter than ``GROUP``."""
    for run in whole_groups(batches):
        levels, _ = weigh_group(run["key"].to_numpy().view(np.uint64), run["n"].to_numpy())
        nodes, zeros, ones, coded = climb(levels[-1][1], GROUP - 1)[1]
        yield pa.record_batch([pa.array(nodes.view(np.int64)), pa.array(zeros), pa.array(ones), pa.array(coded)],
                              names=["node", "zeros", "ones", "coded"])


def mix_short(level: list[np.ndarray]) -> np.ndarray:
    """From the sums of :func:`short_contexts`, in order of nodes, what :func:`descend` gives for them."""
    levels, place = [], None
    for depth in range(GROUP - 1, -1, -1):
        if levels:
            place, level = climb(level, depth)
        level[3], share = weigh(*level[1:])
        levels.append((place, level, share))
    above = np.repeat([[0.5], [0.0], [1.0]], len(level[0]), axis=1)
    for i in range(len(levels) - 1, -1, -1):
        _, level, share = levels[i]
        above = descend(above, level[1], level[2], share)
        if i:
            above = above[:, levels[i][0]]
    return above


class GramTable:
    """Log10 probabilities by gram, in an open hash table that is searched for many grams at once."""

    def __init__(self, grams: np.ndarray, logs: np.ndarray):
        self.bits = max(len(grams), 1).bit_length() + 1
        self.grams = np.full(1 << self.bits, MASK, np.uint64)  # no gram has more than 48 bits
        self.logs = np.zeros(1 << self.bits)
        place, left = self.place(grams), np.arange(len(grams))
        while len(left):
            free = left[self.grams[place[left]] == np.uint64(MASK)]
            self.grams[place[free]] = grams[free]
            left = left[self.grams[place[left]] != grams[left]]
            place[left] = place[left] + 1 & (1 << self.bits) - 1
        self.logs[place] = logs

    def place(self, grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(BASE) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each gram's log10 probability (0 if it is not here), and whether it is here."""
        place = self.place(grams)
        found = self.grams[place]
        left = np.flatnonzero((found != grams) & (found != np.uint64(MASK)))
        while len(left):
            place[left] = place[left] + 1 & (1 << self.bits) - 1
            found[left] = self.grams[place[left]]
            left = left[(found[left] != grams[left]) & (found[left] != np.uint64(MASK))]
        return self.logs[place], found == grams


def most_frequent(rows: DataFrame, count: str, most: int) -> Column:
    """A condition that holds for the rows with the largest counts, ``most`` of them at most.

    Counts are compared in steps of a tenth, so rows with equal counts are treated alike.
    """
    step = F.floor(F.log(F.col(count)) / np.log(1.1))
    least, held = 0, 0
    for r in rows.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        if (held := held + r["count"]) > most:
            least = r.step + 1
            break
    return step >= least


def train(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Log10 probability of every gram (``key``, ``uses``, ``log``), and the word counts (``key``, ``n``)."""
    counts = stored(docs.select("held_out", "text").mapInArrow(count_text, "kind byte, key long, n long, uses long")
                    .groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")), "text-counts")
    group = F.expr(f"shiftright(key, 8) & {(1 << 8 * GROUP) - 1}")
    grams = counts.where("kind = 1").select("key", "n", "uses").repartition(group).sortWithinPartitions(group)
    short = (grams.mapInArrow(short_contexts, "node long, zeros double, ones double, coded double")
             .groupBy("node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "coded"))).toArrow().sort_by("node"))
    nodes = short["node"].to_numpy().view(np.uint64)
    model = docs.sparkSession.sparkContext.broadcast(
        (nodes, mix_short([nodes, *(short[c].to_numpy() for c in ("zeros", "ones", "coded"))])))

    def gram_logs(batches):
        nodes, mixed = model.value
        for run in whole_groups(batches):
            levels, bits = weigh_group(run["key"].to_numpy().view(np.uint64), run["n"].to_numpy())
            shorter = levels[-1][1][0] & np.uint64((1 << 8 * GROUP) - 1)
            above = mixed[:, np.searchsorted(nodes, shorter)]
            for place, level, share in reversed(levels):
                above = descend(above, level[1], level[2], share)[:, place]
            one = np.clip(above[0], 1e-12, 1 - 1e-12)
            logs = np.log10(np.where(bits, one, 1 - one)).reshape(8, -1).sum(axis=0)
            yield from pa.table({"key": run["key"], "uses": run["uses"], "log": logs}).to_batches(100_000)
    return stored(grams.mapInArrow(gram_logs, "key long, uses long, log double"), "gram-scores"), counts.where("kind = 0")


ROWS = ("row long, id long, held_out boolean, n_tokens long, head_known long, head_log double, score double, "
        "others array<long>, rare_grams array<long>")


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the rows of ``docs`` that are not ``held_out`` and score all of them.

    Returns the id, ``held_out``, ``n_tokens`` (words and an end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under add-one word frequencies) and ``score``
    (log10 probability under the byte model), for every row. Null texts count as empty: their only
    token is the end. A null ``held_out`` counts as false; repeated rows are learnt and scored as
    often as they occur. Further columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(text_col).alias("text"))
    grams, words = train(docs)
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = most_frequent(words, "n", HEAD_WORDS)
    head = words.where(frequent).select("key", "n").toArrow()
    keys = head["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    common = most_frequent(grams, "uses", HEAD_GRAMS)
    top = grams.where(common).select("key", "log").toArrow()
    table = GramTable(top["key"].to_numpy().view(np.uint64), top["log"].to_numpy())
    model = spark.sparkContext.broadcast((table, keys[order], np.log10(head["n"].to_numpy()[order] + 1.0)))

    def score(batches):
        (table, known, logs), row = model.value, TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch):
                data, at = text_bytes(part.column("text"))
                words = find_words(data, at)
                place = np.minimum(np.searchsorted(known, words.hash), max(len(known) - 1, 0))
                hit = known[place] == words.hash if len(known) else np.zeros(len(place), bool)
                sums = np.concatenate([[0], np.cumsum(np.where(hit, logs[place], 0) if len(known) else hit)])
                hits = np.concatenate([[0], np.cumsum(hit)])
                lacking = (np.arange(len(hit) + 1) - hits)[words.first].astype(np.int32)
                text = text_grams(data, at)
                gain, here = table.find(text)
                begin = at + np.arange(len(at))  # every text has an end mark
                gain = np.concatenate([[0], np.cumsum(gain)])[begin]
                rare = np.concatenate([[0], np.cumsum(~here)])[begin].astype(np.int32)
                yield pa.record_batch([
                    pa.array(row + np.arange(len(at) - 1)), part.column("id"), part.column("held_out"),
                    pa.array(words.counts + 1), pa.array(np.diff(hits[words.first])), pa.array(np.diff(sums[words.first])),
                    pa.array(np.diff(gain)),
                    pa.ListArray.from_arrays(pa.array(lacking), pa.array(words.hash[~hit].view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(rare), pa.array(text[~here].view(np.int64)))],
                    names=["row", "id", "held_out", "n_tokens", "head_known", "head_log", "score", "others",
                           "rare_grams"])
                row += len(at) - 1
    rows = stored(docs.mapInArrow(score, ROWS), "text-scores")
    # Words beyond the head: either rare or unseen, which a join with their counts tells.
    rare = words.where(~frequent)
    others = (rows.select("row", F.explode("others").alias("key")).groupBy("row", "key").agg(F.count("*").alias("times"))
              .join(rare, "key").groupBy("row")
              .agg(F.sum("times").alias("known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("log")))
    longer = (rows.select("row", F.explode("rare_grams").alias("key")).groupBy("row", "key").agg(F.count("*").alias("times"))
              .join(grams.where(~common), "key").groupBy("row").agg(F.sum(F.col("times") * F.col("log")).alias("rare_score")))
    ends = words.where(F.col("key") == END_WORD).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    nothing = F.lit(0)
    return (rows.join(others, "row", "left").join(longer, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens",
        (F.col("head_known") + F.coalesce("known", nothing) + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("head_log") + F.coalesce("log", F.lit(0.0)) + F.lit(float(np.log10(ends + 1.0)))
         - F.col("n_tokens") * F.lit(float(np.log10(total + distinct + 1.0)))).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score")))
