"""Knowledge documents: the current version of each file, with line ends normalised."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import normalize_newlines
from ..operators.joins import small_side

log = logging.getLogger(__name__)


def latest_versions(docs: DataFrame, name: str = "file_name", updated: str = "updated_at",
                    key: str = "doc_id") -> DataFrame:
    """``(file_name, doc_id)`` of the newest version per file (ties: larger doc_id).

    Only keys are aggregated; texts are picked afterwards by doc_id.
    """
    return docs.groupBy(name).agg(F.max_by(F.col(key), F.struct(updated, key)).alias(key))


def current_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(current documents, skipped files).

    Current: one row per file whose newest version has text: ``source``, ``doc_id`` and
    ``text`` with CR LF and lone CR turned into LF. Skipped: files whose newest version has
    null text (older versions are not used).
    """
    latest = small_side(latest_versions(docs).select("doc_id"))
    newest = docs.join(latest, "doc_id", "left_semi")
    current = newest.filter(F.col("text").isNotNull()).select(
        F.col("file_name").alias("source"), "doc_id", normalize_newlines(F.col("text")).alias("text"))
    skipped = newest.filter(F.col("text").isNull()).select(F.col("file_name").alias("source"), "doc_id")
    return current, skipped


def read_knowledge_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """One row per whole UTF-8 file: ``source`` (file name) and ``text``; missing files are skipped."""
    found = []
    for p in paths:
        try:
            spark.read.text(p, wholetext=True)  # resolving the path fails fast when it is missing
            found.append(p)
        except AnalysisException:
            log.warning("skipping missing knowledge file %s", p)
    if not found:
        return spark.createDataFrame([], "source string, text string")
    df = spark.read.text(found, wholetext=True)
    return df.select(F.col("_metadata.file_name").alias("source"), normalize_newlines(F.col("value")).alias("text"))
