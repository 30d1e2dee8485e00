"""Divergence of sources against a plain calculation over all terms."""

import re
from collections import Counter, defaultdict

from shopgrain.llm import source_divergence as D

# Invented texts; the odd rows have null or empty fields, repeated ids and letters beyond ASCII.
WORDS = ["apple", "Berry", "Éclair", "éclair", "don't", "x1y", "日本", "the", "of", "rare"]


def made_up_documents():
    rows = []
    for i in range(160):
        text = " ".join(WORDS[(i * k + k * k) % (4 + i % 7)] for k in range(1, 12 + i % 5))
        rows.append((i, text, ("en", "de", None)[i % 3], ("web", "news", "", None, "ü")[i * 7 % 11 % 5], 1))
    return rows + [(1, None, "en", "silent", 0), (1, "", "xx", "alone", 0), (None, "the the", "en", "web", None), (1, None, "en", "silent", 0)]


def expected(rows, least):
    use, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        use[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        groups = {s: c for (x, s), c in use.items() if x == lang}

        def share(c):
            total = sum(c[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10 ** 9 * (c[t] + 2) // total for t in kept}
        whole, part = share(sum(groups.values(), Counter())), {s: share(c) for s, c in groups.items()}

        def far(p, q):
            return (p - q) ** 2 // (p + q)
        for s in groups:
            pairs = [(-sum(far(part[s][t], part[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            terms = [(-far(part[s][t], whole[t]), t.encode()) for t in kept if groups[s][t] and part[s][t] > whole[t]]
            for name, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out |= {(lang, s, name, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return out


def test_divergence_equals_plain_calculation(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, term int").repartition(5)
    got = D.source_divergence(docs).select("lang", "source", "part", "item", "value", "rank").collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == expected(rows, 10)
    assert D.source_divergence(docs.limit(0)).count() == 0


def test_small_blocks_give_sorted_runs(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(D, "BLOCK_POSTINGS", 3)
    batch = pa.record_batch([pa.array(["en"] * 4), pa.array(["a", "b", "a", "b"]), pa.array([b"y x", b"x", b"X z 1 z", b""])], names=["lang", "source", "text"])
    runs = list(D.index_blocks([batch]))
    assert len(runs) == 3 and all(r.column("term").to_pylist() == sorted(r.column("term").to_pylist()) for r in runs)


def test_shares_are_exact_for_huge_counts():
    import numpy as np
    counts, total = np.array([2, 10 ** 15 - 7, 10 ** 15], np.int64), 10 ** 15
    assert D.shares(counts, total).tolist() == [1 + 10 ** 9 * int(c) // total for c in counts]
