"""JSONL corpora: validate lines into examples, write split folders, read them back."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.layouts import to_jsonl
from ..functions.text import strip_whitespace
from ..operators.sampling import SPLIT_NAMES
from .json_fields import is_object, member_type, parse_line
from .run_log import of_finished_runs

_TEXT = "$.text"


def classify_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``_status`` ('valid', 'blank' or an error reason) and ``text`` for valid lines.

    A line is valid when, without surrounding whitespace, it is a JSON object whose ``text``
    member is a string. Its text is kept exactly as encoded.
    """
    v = parse_line(F.col(line))
    ttype = member_type(v, "text")
    status = (F.when(F.length(strip_whitespace(F.col(line))) == 0, F.lit("blank"))
              .when(v.isNull(), F.lit("unparseable"))
              .when(~is_object(v), F.lit("not an object"))
              .when(ttype.isNull(), F.lit("no text"))
              .when(ttype == F.lit("VOID"), F.lit("null text"))
              .when(ttype != F.lit("STRING"), F.lit("text not a string"))
              .otherwise(F.lit("valid")))
    text = F.when(status == F.lit("valid"), F.try_variant_get(v, _TEXT, "string"))
    return df.withColumn("_status", status).withColumn("text", text)


def read_example_lines(lines: DataFrame, line: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split raw corpus lines into (valid examples, quarantine).

    Blank lines are skipped silently; every other invalid line goes to the quarantine with
    its ``line_id`` and reason. The valid frame has the input columns without ``line``, plus
    ``text``.
    """
    classified = classify_lines(lines, line)
    keep = [c for c in lines.columns if c != line]
    valid = classified.filter(F.col("_status") == "valid").select(*keep, "text")
    quarantine = (classified.filter(~F.col("_status").isin("valid", "blank"))
                  .select(*[c for c in ("line_id", "split", "part_file", "line_no") if c in lines.columns],
                          F.col("_status").alias("reason"), F.col(line)))
    return valid, quarantine


def write_corpus(df: DataFrame, out: str, splits: Sequence[str] = SPLIT_NAMES, text: str = "text") -> list[str]:
    """Write ``<out>/<split>.jsonl/`` folders of part files, one ``{"text": ...}`` per line.

    Each folder is replaced (Spark overwrite mode). The encoded lines are persisted once and
    written per split. Returns the written folders.
    """
    encoded = df.select("split", to_jsonl(F.col(text)).alias("value")).persist(StorageLevel.DISK_ONLY)
    paths = []
    try:
        for s in splits:
            path = os.path.join(out, f"{s}.jsonl")
            encoded.filter(F.col("split") == s).select("value").write.mode("overwrite").text(path)
            paths.append(path)
    finally:
        encoded.unpersist()
    return paths


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read one written split folder back; ``_SUCCESS`` and blank lines are skipped.

    Of a corpus that grows by runs, lines of runs that did not end are left out.
    """
    lines = spark.read.text(path)
    lines = lines.select("*", F.col("_metadata.file_name").alias("part_file"))
    if "run" in lines.columns:
        lines = of_finished_runs(lines, os.path.dirname(path.rstrip("/")))
    raw = lines.select("part_file", F.col("value").alias("line"))
    valid, _ = read_example_lines(raw)
    return valid


def read_corpus_splits(spark: SparkSession, out: str, splits: Sequence[str] = SPLIT_NAMES) -> DataFrame:
    """All split folders under ``out`` as ``(split, text)``."""
    frames = [read_corpus(spark, os.path.join(out, f"{s}.jsonl")).select(F.lit(s).alias("split"), "text")
              for s in splits]
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result
