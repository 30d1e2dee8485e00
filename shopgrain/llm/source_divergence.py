"""How far the sources of a language differ in their words, from one pass over the texts.

Each task builds an inverted index of its texts in memory: for every language, source and term the
number of documents and occurrences. When the block is full it is put out as a run sorted by term
and a new one begins, so memory is bounded whatever the vocabulary. A shuffle deals the runs to
hash shards of the terms, whose external sort merges them (a heap merge of sorted, spilled files);
a last stream over each shard adds up equal postings and keeps the terms of enough documents.

Groups are then compared by exact whole-number shares. A term that neither of two sources uses adds
the same amount for each pair, so that amount times the number of terms is the base value of a pair;
while the terms stream past, only the corrections for terms that a source does use are added to it.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .storage import stored

#: Runs of ASCII letters and characters beyond ASCII, as bytes of UTF-8.
TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
UNIT = 1_000_000_000
#: Postings held in memory before a run is put out; about 150 bytes each.
BLOCK_POSTINGS = 500_000
TOP_TERMS = 10
POSTING = ["lang", "term", "source", "docs", "n"]


def sorted_run(block: dict) -> pa.RecordBatch:
    """The postings of a block in the order of their terms."""
    rows = [(lang, term, source, docs[term], n) for (lang, source), (count, docs) in block.items() for term, n in count.items()]
    columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.binary(), pa.string(), pa.int64(), pa.int64()))]
    columns[1] = columns[1].cast(pa.string())
    return pa.record_batch(columns, names=POSTING).sort_by([(c, "ascending") for c in POSTING[:3]])


def index_blocks(batches):
    """Index texts block by block. The empty term stands for the documents themselves."""
    block, size = {}, 0
    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            count, docs = block.setdefault((lang, source), (Counter(), Counter()))
            terms = TERM.findall(text.lower())  # lower() of bytes changes A to Z only
            terms.append(b"")
            before = len(count)
            count.update(terms)
            docs.update(set(terms))
            size += len(count) - before
            if size >= BLOCK_POSTINGS:
                yield sorted_run(block)
                block, size = {}, 0
    if block:
        yield sorted_run(block)


def merge_runs(least_docs: int):
    """Add up sorted postings: per term its sources and their counts, if enough documents hold it."""
    def whole_terms(rows):
        rows = rows.groupby(POSTING[:3], as_index=False, sort=False).sum()
        new = (rows["lang"] != rows["lang"].shift()) | (rows["term"] != rows["term"].shift())
        docs = rows["docs"].groupby(new.cumsum()).transform("sum")
        rows, new = rows[(docs >= least_docs) | (rows["term"] == "")], new[(docs >= least_docs) | (rows["term"] == "")]
        first = np.append(np.flatnonzero(new), len(rows)).astype(np.int32)
        heads = rows[new]
        lists = [pa.ListArray.from_arrays(first, pa.array(rows[c], t)) for c, t in (("source", pa.string()), ("n", pa.int64()))]
        return pa.record_batch([pa.array(heads["lang"], pa.string()), pa.array(heads["term"], pa.string()), *lists],
                               names=["lang", "term", "sources", "counts"])

    def merge(batches):
        import pandas as pd
        held = None
        for batch in batches:
            rows = batch.to_pandas()
            rows = rows if held is None else pd.concat([held, rows], ignore_index=True)
            last = rows.iloc[-1]  # its term may go on in the next batch
            unfinished = (rows["lang"] == last["lang"]) & (rows["term"] == last["term"])
            held = rows[unfinished].groupby(POSTING[:3], as_index=False, sort=False).sum()
            if not unfinished.all():
                yield whole_terms(rows[~unfinished])
        if held is not None:
            yield whole_terms(held)
    return merge


def term_frequencies(docs: DataFrame, least_docs: int) -> DataFrame:
    """Kept terms of each language with the sources that use them: ``lang``, ``term``, ``sources``, ``counts``.

    The row of the empty term lists all sources of a language.
    """
    ship_package(docs.sparkSession)
    columns = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")]
    runs = (docs.select(*columns).withColumn("text", F.col("text").cast("binary"))
            .mapInArrow(index_blocks, "lang string, term string, source string, docs long, n long"))
    return (runs.repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
            .mapInArrow(merge_runs(least_docs), "lang string, term string, sources array<string>, counts array<long>"))


def shares(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(UNIT * counts / total), digit by digit, as the product would not fit 64 bits."""
    done, rest = np.zeros_like(counts), counts
    for _ in range(3):
        done, rest = done * 1000 + rest * 1000 // total, rest * 1000 % total
    return done + 1


def distance(p, q):
    """A term's part in the divergence of two groups with these shares."""
    return (p - q) * (p - q) // (p + q)


class Language:
    """Shares of one language: its sources in a fixed order, their counts and the number of terms."""

    def __init__(self, terms: int, totals: dict[str, int]):
        self.terms, self.sources = terms, sorted(totals)
        self.place = {s: i for i, s in enumerate(self.sources)}
        counts = np.array([totals[s] for s in self.sources], np.int64)
        self.sizes, self.size = counts + 2 * terms, int(counts.sum()) + 2 * terms
        self.unused = shares(np.full(len(counts), 2, np.int64), np.maximum(self.sizes, 1))
        self.base = distance(self.unused[:, None], self.unused)

    def corrections(self, term: np.ndarray, source: np.ndarray, n: np.ndarray, p: np.ndarray) -> np.ndarray:
        """What used terms add to the base value of every pair of sources (half of it: add the transpose)."""
        out = np.zeros_like(self.base)
        # Terms that one source uses, against the share of unused ones in all others.
        _, at, times = np.unique(np.stack([source, n]), axis=1, return_index=True, return_counts=True)
        for k in range(0, len(at), 1 + (1 << 22) // len(self.sources)):
            i, m = at[k:k + 1 + (1 << 22) // len(self.sources)], times[k:k + 1 + (1 << 22) // len(self.sources)]
            np.add.at(out, source[i], (distance(p[i, None], self.unused) - self.base[source[i]]) * m[:, None])
        # Terms that both use: entries of a term lie side by side.
        step = 1
        while len(i := np.flatnonzero(term[step:] == term[:-step])):
            a, b, p1, p2 = source[i], source[i + step], p[i], p[i + step]
            np.add.at(out, (a, b), distance(p1, p2) - distance(p1, self.unused[b]) - distance(self.unused[a], p2) + self.base[a, b])
            step += 1
        return out


def compare_terms(languages: dict[str, Language]):
    """Stream the kept terms past: corrections of pairs, and terms that a source uses more than its language does."""
    def compare(batches):
        pairs = {lang: np.zeros_like(x.base) for lang, x in languages.items()}
        for batch in batches:
            lang_of = np.array(batch.column("lang").to_pylist(), object)
            terms = batch.column("term").to_pylist()
            lists = batch.column("counts")
            begin, end = lists.offsets.to_numpy()[:-1], lists.offsets.to_numpy()[1:]
            all_n, all_sources = lists.values.to_numpy(), np.array(batch.column("sources").values.to_pylist(), object)
            used = np.array([t != "" for t in terms])
            for lang in set(lang_of[used]):
                rows = np.flatnonzero(used & (lang_of == lang))
                here = languages[lang]
                term = np.repeat(rows, (end - begin)[rows])
                entry = np.concatenate([np.arange(a, b) for a, b in zip(begin[rows], end[rows])])
                source, n = np.array([here.place[s] for s in all_sources[entry]]), all_n[entry]
                p = shares(n + 2, here.sizes[source])
                pairs[lang] += here.corrections(term, source, n, p)
                total = np.zeros(len(terms), np.int64)
                np.add.at(total, term, n)
                q = shares(total[term] + 2, here.size)
                more = np.flatnonzero(p > q)
                yield pa.record_batch([pa.array([lang] * len(more), pa.string()), pa.array([here.sources[s] for s in source[more]], pa.string()),
                                       pa.array(["term"] * len(more), pa.string()), pa.array([terms[t] for t in term[more]], pa.string()),
                                       pa.array(distance(p, q)[more])], names=["lang", "source", "part", "item", "value"])
        for lang, found in pairs.items():
            here, found = languages[lang], found + found.T
            a, b = np.nonzero(found)
            yield pa.record_batch([pa.array([lang] * len(a), pa.string()), pa.array([here.sources[s] for s in a], pa.string()),
                                   pa.array(["pair"] * len(a), pa.string()), pa.array([here.sources[s] for s in b], pa.string()),
                                   pa.array(found[a, b])], names=["lang", "source", "part", "item", "value"])
    return compare


def source_divergence(docs: DataFrame, least_docs: int = 10, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Rows of part ``pair`` rank all other sources of the language by their distance in word use; rows
    of part ``term`` name the words that set a source apart from its whole language. Both are sorted
    by falling value, then by item. Only terms in at least ``least_docs`` documents of a language
    count. Null ``lang``, ``source`` and ``text`` are read as empty strings; repeated rows count as
    often as they occur, a source without terms takes part in pairs, and an empty table gives no rows.
    Further columns are ignored.

    The totals of all sources are collected. Their number is small: for each language the result
    alone has as many rows as there are pairs of its sources.
    """
    spark = docs.sparkSession
    terms = stored(term_frequencies(docs, least_docs), "terms")
    is_term = F.col("term") != ""
    sizes = {r.lang: r.n for r in terms.groupBy("lang").agg(F.sum(is_term.cast("long")).alias("n")).collect()}
    totals: dict[str, dict[str, int]] = {lang: {} for lang in sizes}
    entries = terms.select("lang", "term", F.explode(F.arrays_zip("sources", "counts")).alias("e"))
    for r in entries.groupBy("lang", "e.sources").agg(F.sum(F.when(is_term, F.col("e.counts")).otherwise(0)).alias("n")).collect():
        totals[r.lang][r.sources] = r.n
    languages = {lang: Language(n, totals[lang]) for lang, n in sizes.items()}
    found = stored(terms.mapInArrow(compare_terms(languages), "lang string, source string, part string, item string, value long"), "compared")

    groups = spark.createDataFrame([(lang, s, int(u), x.terms) for lang, x in languages.items() for s, u in zip(x.sources, x.unused)],
                                   "lang string, source string, p long, terms long")
    others = groups.select("lang", F.col("source").alias("item"), F.col("p").alias("q"))
    base = (groups.join(others, "lang").where("source != item")
            .select("lang", "source", F.lit("pair").alias("part"), "item", F.expr("terms * ((p - q) * (p - q) div (p + q))").alias("value")))
    pairs = (base.unionByName(found.where("part = 'pair' AND source != item"))
             .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    return pairs.select("*", rank).unionByName(
        found.where("part = 'term'").select("*", rank).where(F.col("rank") <= top_terms))
