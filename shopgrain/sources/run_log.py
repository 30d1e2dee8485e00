"""A log of the runs that have added to a folder, and of the keys that each has written.

Jobs that only ever append files write them under a run of their own and enter the run in
``<root>/runs`` last. Readers leave out what belongs to no entered run, so a run that failed half-way
is as if it had never begun, and a run that had nothing to write still counts. ``<root>/keys`` keeps
the written keys in folders by hash: a load is compared with the folders of its own keys only.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import small_side

#: Each run writes a file to every folder; only loads of fewer keys than folders leave some unread.
KEY_FOLDERS = 32


def read_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """A Parquet folder, or None while nothing is in it. With a schema no file is opened for it."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException:
        return None


def new_run() -> str:
    """A name that no other run has; its first letter keeps Spark from reading it as a number."""
    return "r" + uuid.uuid4().hex


def finished_runs(spark: SparkSession, root: str) -> DataFrame | None:
    """``run`` and its ``number`` (1, 2, ...) for all runs that ended, or None before the first."""
    return read_or_none(spark, os.path.join(root, "runs"))


def last_run(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """Number and name of the newest run that ended; 0 and None before the first."""
    runs = finished_runs(spark, root)
    last = None if runs is None else runs.agg(F.max(F.struct("number", "run")).alias("m")).first()["m"]
    return (0, None) if last is None else (last["number"], last["run"])


def finish_run(spark: SparkSession, root: str, run: str, number: int) -> None:
    """Enter a run in the log: from now on its files count."""
    (spark.range(1).select(F.lit(run).alias("run"), F.lit(number).alias("number"))
     .write.mode("append").parquet(os.path.join(root, "runs")))


def of_finished_runs(rows: DataFrame, root: str) -> DataFrame:
    """The rows whose ``run`` is in the log."""
    runs = finished_runs(rows.sparkSession, root)
    return rows.limit(0) if runs is None else rows.join(small_side(runs.select("run")), "run", "left_semi")


def _folder(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(KEY_FOLDERS)).cast("int")


def write_keys(rows: DataFrame, key: str, root: str, run: str) -> None:
    """Keep the keys of ``rows`` as written by ``run``, one file for each folder."""
    (rows.select(key, _folder(key).alias("folder"), F.lit(run).alias("run")).repartition("folder")
     .write.mode("append").partitionBy("folder", "run").parquet(os.path.join(root, "keys")))


def written_keys(rows: DataFrame, key: str, root: str) -> DataFrame | None:
    """Those keys of ``rows`` that a finished run has written, or None if there are no keys yet.

    Only the folders that the keys of ``rows`` fall into are read. The load is sent to them while it is
    small, so keys of earlier runs are not shuffled.
    """
    kind = rows.schema[key].dataType.simpleString()
    keys = read_or_none(rows.sparkSession, os.path.join(root, "keys"), f"`{key}` {kind}, folder int, run string")
    if keys is None:
        return None
    load = small_side(rows.select(key).distinct())
    folders = [r.folder for r in load.select(_folder(key).alias("folder")).distinct().collect()]  # KEY_FOLDERS at most
    return of_finished_runs(keys.where(F.col("folder").isin(folders)), root).join(load, key, "left_semi").select(key)


def unwritten(rows: DataFrame, key: str, root: str) -> DataFrame:
    """The rows whose key no finished run has written. Rows without a key are left out."""
    rows = rows.where(F.col(key).isNotNull())
    known = written_keys(rows, key, root)
    return rows if known is None else rows.join(small_side(known.distinct()), key, "left_anti")
