"""Intermediate results kept in the shared work folder, so that lost executors cost no reruns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import work_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    The written table cuts the lineage: later jobs reread files that every executor can reach.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
