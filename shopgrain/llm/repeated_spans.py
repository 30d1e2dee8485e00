"""Remove passages that repeat across a corpus, by hashing runs of consecutive sentences.

Texts are cut into sentences (at punctuation and line ends; a stretch of ``CUT_WITHIN`` words without
either is also cut after its word with the smallest hash, so that copies are cut alike). From every
sentence, the shortest run with enough sentences and words is hashed. Of all equal runs in the corpus,
the one with the smallest document id and place is the first; sentences covered by any other are removed.

With the default sizes, every passage of 46 words or more that occurs twice holds an equal run, wherever
it begins and ends: a sentence starts within its first 10 words, the run from there ends within 28 more,
and text around the passage only moves cuts in its first 8 and last 9 words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .storage import stored
from .words import BASE, Words, find_words, mix, over_texts, text_bytes

MIN_SENTENCES = 3
MIN_WORDS = 20
#: Of so many words in a row, at least one ends a sentence. Twice as many are fewer than ``MIN_WORDS``,
#: so any run with enough words has enough sentences, and its end depends on nothing before it.
CUT_WITHIN = 9
ENDS = np.isin(np.arange(256), np.frombuffer(b".!?;:,", np.uint8))


def smallest_of_stretches(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Marks the smallest hash of every ``CUT_WITHIN`` words in a row that hold no sentence end."""
    marked = np.zeros(len(hashes), bool)
    n = len(hashes) - CUT_WITHIN + 1
    if n > 0:
        before = np.concatenate([[0], np.cumsum(ends)])
        begin = np.flatnonzero(before[CUT_WITHIN:] == before[:n])
        least = hashes[begin]
        for j in range(1, CUT_WITHIN):
            least = np.minimum(least, hashes[begin + j])
        for j in range(CUT_WITHIN):
            marked[begin[hashes[begin + j] == least] + j] = True
    return marked


def sentence_starts(data: np.ndarray, words: Words) -> np.ndarray:
    """Index of the first word of every sentence."""
    if not len(words.start):
        return np.zeros(0, np.int64)
    follow = np.concatenate([words.start[1:], [len(data)]])
    marks = np.concatenate([[0], np.cumsum(data == 10)])
    line_end = marks[follow] > marks[words.start]
    spaces = np.concatenate([[0], np.cumsum(data <= 32)])
    last = follow - 1 - (spaces[follow] - spaces[words.start])  # separators follow the word, none is inside
    last = np.clip(last, words.start, None)
    ends = line_end | ENDS[data[last]]
    ends[words.first[1:][words.counts > 0] - 1] = True  # so no stretch reaches into the next text
    ends |= smallest_of_stretches(words.hash, ends)
    starts = np.zeros(len(words.start), bool)
    starts[1:] = ends[:-1]
    starts[words.first[:-1][words.counts > 0]] = True
    return np.flatnonzero(starts)


def runs(words: Words, starts: np.ndarray, min_sentences: int, min_words: int):
    """From each sentence the shortest run that is long enough: first and last sentence, and hash."""
    n = len(words.start)
    bounds = np.concatenate([starts, [n]])
    stop = np.maximum(np.searchsorted(bounds, starts + min_words), np.arange(len(starts)) + min_sentences)
    doc_end = np.searchsorted(bounds, np.repeat(words.first[1:], words.counts)[starts]) if n else stop
    ok = np.flatnonzero(stop <= doc_end)
    # Sums of word hashes times rising powers; a run's hash is a difference, moved to power 0.
    power = np.full(n + 1, BASE, np.uint64)
    power[0] = 1
    power = np.cumprod(power)
    inverse = np.full(n + 1, pow(BASE, -1, 1 << 64), np.uint64)
    inverse[0] = 1
    inverse = np.cumprod(inverse)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hash * power[:n])])
    a, b = starts[ok], bounds[stop[ok]]
    return ok, stop[ok] - 1, mix((sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64))


def repeated_runs(docs: DataFrame, id_col: str, text_col: str, min_sentences: int, min_words: int) -> DataFrame:
    """Runs that occur earlier in the corpus: ``id``, ``start`` and ``end`` sentence, ``first_id``."""
    def work(batch):
        data, at = text_bytes(batch.column("text"))
        words = find_words(data, at)
        starts = sentence_starts(data, words)
        a, b, key = runs(words, starts, min_sentences, min_words)
        doc = np.searchsorted(words.first, starts, side="right") - 1
        base = np.searchsorted(starts, words.first[:-1])[doc]  # sentences are counted within each text
        return pa.record_batch([batch.column("id").take(pa.array(doc[a])), pa.array((a - base[a]).astype(np.int32)),
                                pa.array((b - base[a]).astype(np.int32)), pa.array(key.view(np.int64))],
                               names=["id", "start", "end", "key"])
    spans = (docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .mapInArrow(over_texts(work), "id long, start int, end int, key long"))
    # Running minima need no buffer, so a run with millions of copies streams past.
    before = Window.partitionBy("key").orderBy("id", "start").rowsBetween(Window.unboundedPreceding, 0)
    return (spans.withColumn("first", F.min(F.struct("id", "start")).over(before))
            .where("first.id != id or first.start != start")
            .select("id", "start", "end", F.col("first.id").alias("first_id")))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_sentences: int = MIN_SENTENCES, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents that lose sentences: id, ``kept_text``, ``n_sentences``, ``n_removed``, ``first_ids``.

    ``first_ids`` lists the documents that keep a removed passage. A text without repeated passages
    is not returned; nor are null and empty texts and rows without an id. Rows that share an id
    count as one document, whose first copy of a passage stays. Further columns are ignored.
    """
    ship_package(docs.sparkSession)
    repeats = stored(repeated_runs(docs, id_col, text_col, min_sentences, min_words), "repeated-runs")
    # A document's own runs only, so a list is no longer than its text.
    cuts = repeats.groupBy("id").agg(
        F.collect_set(F.struct("start", "end")).alias("cuts"), F.array_sort(F.collect_set("first_id")).alias("first_ids"))

    def work(batch):
        data, at = text_bytes(batch.column("text"))
        words = find_words(data, at)
        starts = sentence_starts(data, words)
        base = np.searchsorted(starts, words.first)
        kept, total, removed = [], [], []
        for i, row in enumerate(batch.column("cuts").to_pylist()):
            n = int(base[i + 1] - base[i])
            steps = np.zeros(n + 1, np.int64)
            for cut in row:
                if cut["end"] < n:  # rows that repeat an id may have shorter texts
                    steps[cut["start"]] += 1
                    steps[cut["end"] + 1] -= 1
            gone = steps.cumsum()[:n] > 0
            places = np.concatenate([words.start[starts[base[i]:base[i + 1]]], [at[i + 1]]])
            text = data[at[i]:places[0]].tobytes() + b"".join(
                data[places[j]:places[j + 1]].tobytes() for j in np.flatnonzero(~gone))
            kept.append(text.decode())
            total.append(n)
            removed.append(int(gone.sum()))
        return pa.record_batch([batch.column("id"), pa.array(kept, pa.string()), pa.array(total, pa.int64()),
                                pa.array(removed, pa.int64()), batch.column("first_ids")],
                               names=["id", "kept_text", "n_sentences", "n_removed", "first_ids"])
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(cuts, "id")
            .mapInArrow(over_texts(work), "id long, kept_text string, n_sentences long, n_removed long, "
                                          "first_ids array<long>").withColumnRenamed("id", id_col))
