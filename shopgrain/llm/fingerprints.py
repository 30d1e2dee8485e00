"""Document fingerprints: scaled sketches of word shingles.

A sketch keeps every shingle hash below one fixed fraction of the hash range, whatever the length of
the text. Sketches of any texts can therefore be merged (united) and compared: the shared part of two
sketches estimates the shared part of the texts. The smallest hash of a text is always kept, so only
texts without words have an empty sketch.

A fingerprint is text: the kept hashes in ascending order, twelve hexadecimal digits each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .words import distinct, find_words, over_texts, shingles, text_bytes

#: One in so many shingles is kept.
SCALE = 2
DIGITS = 12


def sketch_texts(column: pa.Array, words: int = 5) -> list[str]:
    """Fingerprint of every text of an Arrow column; null counts as empty."""
    hashes, first = distinct(*shingles(find_words(*text_bytes(column)), words))
    hashes >>= np.uint64(64 - 4 * DIGITS)
    keep = hashes < np.uint64((1 << 4 * DIGITS) // SCALE)
    keep[first[:-1][np.diff(first) > 0]] = True
    digits = hashes[keep].astype(">u8").tobytes().hex()
    skip, at = 16 - DIGITS, np.concatenate([[0], np.cumsum(keep)])[first].tolist()
    return ["".join(digits[16 * i + skip:16 * i + 16] for i in range(a, b)) for a, b in zip(at[:-1], at[1:])]


def read_sketch(fingerprint: str) -> set[str]:
    """The hashes of a fingerprint."""
    return {fingerprint[i:i + DIGITS] for i in range(0, len(fingerprint), DIGITS)}


def likeness(a: str, b: str) -> float:
    """Estimated Jaccard similarity of the texts of two fingerprints, 0 to 1; 1 if they are equal."""
    if a == b:
        return 1.0
    left, right = read_sketch(a), read_sketch(b)
    return len(left & right) / max(len(left | right), 1)


def containment(a: str, b: str) -> float:
    """Estimated share of the first text's shingles that the second one has too."""
    if a == b:
        return 1.0
    left, right = read_sketch(a), read_sketch(b)
    return len(left & right) / max(len(left), 1)


def merge(a: str, b: str) -> str:
    """The fingerprint of two texts taken together."""
    smallest, *others = sorted(read_sketch(a) | read_sketch(b)) or [""]
    limit = f"{(1 << 4 * DIGITS) // SCALE:0{DIGITS}x}"
    return "".join([smallest, *(h for h in others if h < limit)])


def compare_texts(docs: DataFrame, others: dict[str, tuple[str, str | None]], id_col: str = "doc_id",
                  text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Fingerprint a text column and compare it with other text columns of the same row.

    ``others`` maps a text column to the name for its likeness to ``text_col`` and, if wanted, the
    name for its own fingerprint. Returns the id, ``n_chars`` (code points), ``fingerprint`` and the
    named columns, with the string columns of ``keep``. Null texts count as empty, which have the same fingerprint as texts without
    words. Rows are handled one by one, so repeated ones do no harm, and further columns are ignored.
    """
    ship_package(docs.sparkSession)
    named = [(f"other{i}", near, own) for i, (near, own) in enumerate(others.values())]
    keep = keep or []

    def work(batch):
        prints = sketch_texts(batch.column("text"))
        out = {"id": batch.column("id"), "n_chars": batch.column("n_chars"), "fingerprint": pa.array(prints, pa.string())}
        for column, near, own in named:
            theirs = sketch_texts(batch.column(column))
            out[near] = pa.array(map(likeness, prints, theirs), pa.float64())
            if own:
                out[own] = pa.array(theirs, pa.string())
        return pa.RecordBatch.from_pydict(out | {c: batch.column(c) for c in keep})
    schema = "id long, n_chars long, fingerprint string"
    for _, near, own in named:
        schema += f", {near} double" + (f", {own} string" if own else "")
    schema += "".join(f", `{c}` string" for c in keep)
    text = F.coalesce(F.col(text_col), F.lit(""))
    return (docs.select(F.col(id_col).alias("id"), text.alias("text"), F.length(text).cast("long").alias("n_chars"),
                        *(F.col(c).alias(f"other{i}") for i, c in enumerate(others)), *keep)
            .mapInArrow(over_texts(work), schema).withColumnRenamed("id", id_col))
