"""Streaming training-log summary (restarts and re-flushes resolved)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.training import loss_points


def run_summaries(log_stream: DataFrame) -> DataFrame:
    """Per-run summaries re-emitted whenever a run receives rows (update mode).

    State is three points per run: the smallest and largest train step and the largest eval
    step. Of rows at one step the later-logged counts (equal times: the larger value). Runs with
    neither a train nor an eval value are reported too.
    """
    marker = log_stream.select("run_id", F.lit(None).cast("string").alias("series"),
                               F.lit(None).cast("bigint").alias("step"), "logged_at",
                               F.lit(None).cast("double").alias("value"))
    train, step = F.col("series") == "train", F.col("step").cast("bigint")

    def top(condition, order):
        return F.max(F.when(condition, F.struct(order.alias("order"), "logged_at", "value")))["value"]
    first, last = F.col("first_loss"), F.col("last_loss")
    return (loss_points(log_stream).unionByName(marker).groupBy("run_id")
            .agg(top(train, -step).alias("first_loss"), top(train, step).alias("last_loss"),
                 top(~train, step).alias("last_eval_loss"))
            .select("run_id", "first_loss", "last_loss",
                    F.when(first != 0, (first - last) / first * 100.0).alias("improvement_pct"), "last_eval_loss"))


def start_training_summary(log_stream: DataFrame, out: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Write each micro-batch's updated run summaries to ``out/batch=<id>`` (replays overwrite)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id}"))

    writer = run_summaries(log_stream).writeStream.outputMode("update").foreachBatch(write) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_summaries(spark, out: str) -> DataFrame:
    """The latest summary of every run across all written micro-batches."""
    df = spark.read.parquet(out)
    latest = df.groupBy("run_id").agg(F.max("batch").alias("batch"))
    return df.join(latest, ["run_id", "batch"]).select("run_id", "first_loss", "last_loss", "improvement_pct",
                                                        "last_eval_loss")
