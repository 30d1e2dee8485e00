"""Repair of conversations against a search over all edits."""

import hashlib
import random
from functools import cache

import pytest

from shopgrain.llm import turn_repair as R


def expected(rows):
    """Faults, cheapest edits and repaired turns of one conversation, by trying every edit."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    follow = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    @cache
    def best(i, last, inserts):
        options = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        if inserts < 3:
            options += [(5 + c, "I" + e, ((name, ""), *out)) for name in ("user", "assistant") if (last, name[0]) in follow
                        for c, e, out in [best(i, name[0], inserts + 1)]]
        if i < len(rows):
            _, role, text = rows[i]
            c, e, out = best(i + 1, last, 0)
            options.append((2 + c, "D" + e, out))
            if faults[i] in ("", "truncated"):
                for cost, edit, name in ((0, "K", role), (1, "R", "user"), (1, "R", "assistant")):
                    if (last, name[:1]) in follow:
                        c, e, out = best(i + 1, name[0], 0)
                        options.append((cost + c + 5 * (faults[i] == "truncated"), edit + e, ((name, text), *out)))
        return min(options, default=(10 ** 9, "", ()))
    cost, audit, out = best(0, "", 0)
    letters, turns = [r[1][:1] for r in rows], {r[0] for r in rows} - {None}
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())


@pytest.mark.parametrize("piece_turns", [3, R.PIECE_TURNS])
def test_repair_equals_search_over_all_edits(spark, piece_turns):
    # Made-up turns: missing numbers, repeated and blank texts, broken-off ones, unknown and null roles.
    rnd, talks = random.Random(5), {None: [(0, "user", "no id.")], 1: [(None, None, None)]}
    for i in range(2, 160):
        texts = [f"{w}{end}" for w in ("yes", "no", "well, hm", "né") for end in ("", ".", "! \n", "?")] + ["", " \n", None]
        roles = rnd.choice([["user", "assistant"], ["user", "assistant", "system", "tool", None]])
        talks[i] = [(rnd.choice([t, t, t, t + 1, None]) if i % 3 else t, roles[t % 2] if i % 2 else rnd.choice(roles), rnd.choice(texts))
                    for t in range(rnd.randint(1, 14))]
    rows = [(c, *r, "x") for c, talk in talks.items() for r in talk]
    rnd.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, piece string")
    got = {r[0]: tuple(r)[1:] for r in R.repair_report(R.repair_conversations(turns, piece_turns)).collect()}
    assert got == {c: expected(tuple(talk)) for c, talk in talks.items()}
    assert R.repair_report(R.repair_conversations(turns.limit(0))).count() == 0


def test_block_tables_equal_single_steps():
    t = R.tables()
    assert len(t.vectors) < 100
    for v in range(len(t.vectors)):
        symbols, at = bytes(random.Random(v).choices(range(R.SYMBOLS), k=R.BLOCK)), v
        for x in reversed(symbols):
            at = t.step[at, x]
        assert t.read_back(symbols, v)[1][0] == at
