"""Incremental tables: a labelled review table, a versioned retrieval index and a growing corpus.

All are plain Parquet folders that are only ever appended to, so no run deletes or
rewrites files of an earlier run. Each run is entered in a log (``sources.run_log``) when it
ends; files of runs that failed before that are never read.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.layouts import to_jsonl
from ..operators import prepare
from ..operators.joins import keep, released
from ..operators.sampling import SPLIT_NAMES
from ..sources.knowledge import current_documents
from ..sources.run_log import finish_run, last_run, new_run, of_finished_runs, read_or_none, unwritten, write_keys
from .corpus_job import build_corpus
from .retrieval import knowledge_index

LABEL_COLUMNS = ("review_id", "category", "text", "topic", "sentiment")


def merge_labelled_reviews(spark: SparkSession, incoming: DataFrame, table: str) -> int:
    """Merge a load of raw reviews into the labelled table at ``table``, keyed by review_id.

    Records are cleaned and labelled, copies within the load are collapsed, and only review
    ids not yet in the table are appended (re-delivered copies are identical, so an existing
    id needs no update). Merging the same load again appends nothing. Rows without an id are left
    out. Returns appended rows.
    """
    with released():
        rows = unwritten(incoming.select("review_id", "category", "text", "rating", "overall"), "review_id", table)
        fresh = keep(prepare.label_reviews(prepare.clean_reviews(rows)).dropDuplicates(["review_id"]).select(*LABEL_COLUMNS))
        n, run = fresh.count(), new_run()
        if n:
            fresh.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(os.path.join(table, "rows"))
            write_keys(fresh, "review_id", table, run)
        finish_run(spark, table, run, last_run(spark, table)[0] + 1)
    return n


def read_labelled_reviews(spark: SparkSession, table: str) -> DataFrame:
    """The labelled reviews of all merges that ended."""
    rows = read_or_none(spark, os.path.join(table, "rows"))
    if rows is None:
        return spark.createDataFrame([], "review_id long, category string, text string, topic string, sentiment string")
    return of_finished_runs(rows, table).select(*LABEL_COLUMNS)


INDEX_COLUMNS = ("source", "doc_id", "chunk_no", "chunk", "embedding")


MANIFEST = "source string, doc_id bigint, stored string"


def _current_manifest(spark: SparkSession, root: str) -> tuple[int, DataFrame] | None:
    """Number and files (source, doc_id, stored) of the newest index version; it may have none."""
    version, run = last_run(spark, root)
    if run is None:
        return None
    manifest = read_or_none(spark, os.path.join(root, "manifest"))
    if manifest is None:
        return version, spark.createDataFrame([], MANIFEST)
    return version, manifest.where(F.col("run") == run).select("source", "doc_id", "stored")


def upsert_knowledge_index(spark: SparkSession, documents: DataFrame, root: str, encoder_factory) -> int:
    """Bring the versioned index under ``root`` up to date with ``documents``.

    ``chunks`` holds the chunks of every document once, by the run that stored them; each version
    of ``manifest`` lists its files, their doc_id and that run. Only new or changed files are
    chunked, embedded and written; files whose latest version has no text leave the manifest.
    The version is entered in the log last, so a run that fails part-way leaves files that readers
    never see; nothing is deleted. A version may have no files. When no file changed, nothing is
    written. Returns the version number.
    """
    with released():
        current, _ = current_documents(documents)
        wanted = current.select("source", "doc_id")
        latest = _current_manifest(spark, root)
        run = new_run()
        version, kept, todo = 0, None, current
        if latest is not None:
            version, before = latest
            kept = keep(before.join(wanted, ["source", "doc_id"], "left_semi"))
            todo = current.join(before, ["source", "doc_id"], "left_anti")
            if todo.isEmpty() and kept.count() == before.count():
                return version
        knowledge_index(todo, encoder_factory).select(*INDEX_COLUMNS).withColumn("run", F.lit(run)) \
            .write.mode("append").partitionBy("run").parquet(os.path.join(root, "chunks"))
        files = todo.select("source", "doc_id", F.lit(run).alias("stored"))
        (files if kept is None else files.unionByName(kept)) \
            .withColumn("run", F.lit(run)) \
            .write.mode("append").partitionBy("run").parquet(os.path.join(root, "manifest"))
        finish_run(spark, root, run, version + 1)
    return version + 1


def read_knowledge_index(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed version of the index."""
    latest = _current_manifest(spark, root)
    chunks = None if latest is None else read_or_none(spark, os.path.join(root, "chunks"))
    if chunks is None:
        return spark.createDataFrame([], "source string, doc_id bigint, chunk_no int, chunk string, "
                                         "embedding array<float>")
    return (chunks.join(latest[1].withColumnRenamed("stored", "run"), ["source", "doc_id", "run"], "left_semi")
            .select(*INDEX_COLUMNS))


CORPUS_COLUMNS = ("review_id", "category", "added_by", "split", "text")


def append_corpus(spark: SparkSession, reviews: DataFrame, templates: DataFrame, out: str) -> int:
    """Render the reviews that the corpus under ``out`` lacks and add them; returns their number.

    ``<out>/<split>.jsonl/run=<id>`` gets their JSON lines and ``<out>/examples`` the examples with
    their review ids. Earlier files are never touched, so adding the same reviews again writes
    nothing, and every run counts for ``added_by``, also one that adds nothing. Lines of a run that
    failed before its end are left out by all readers. Reviews without an id are left out.
    """
    with released():
        number, run = last_run(spark, out)[0] + 1, new_run()
        fresh = unwritten(reviews.filter(F.col("text").isNotNull()), "review_id", out)
        examples = keep(build_corpus(fresh.dropDuplicates(["review_id"]), templates)
                        .select("review_id", "category", F.lit(number).alias("added_by"), "split", "text"),
                        StorageLevel.DISK_ONLY)
        added = examples.count()
        if added:
            for split in SPLIT_NAMES:
                examples.filter(F.col("split") == split).select(to_jsonl(F.col("text")).alias("value")) \
                    .write.text(os.path.join(out, f"{split}.jsonl", f"run={run}"))
            examples.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(os.path.join(out, "examples"))
            write_keys(examples, "review_id", out, run)
        finish_run(spark, out, run, number)
    return added


def read_appended_corpus(spark: SparkSession, out: str) -> DataFrame:
    """All examples of a corpus kept by :func:`append_corpus`, with the number of the run that added each."""
    examples = read_or_none(spark, os.path.join(out, "examples"))
    if examples is None:
        return spark.createDataFrame([], "review_id long, category string, added_by int, split string, text string")
    return of_finished_runs(examples, out).select(*CORPUS_COLUMNS)


def read_appended_lines(spark: SparkSession, out: str, split: str) -> DataFrame:
    """The JSON lines (``value``) of one split, from runs that ended."""
    return of_finished_runs(spark.read.text(os.path.join(out, f"{split}.jsonl")), out).select("value")
