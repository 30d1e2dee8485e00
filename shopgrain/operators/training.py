"""Trainer log history: clean loss curves and per-run summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def loss_points(log: DataFrame) -> DataFrame:
    """Log rows as (run_id, series, step, logged_at, value); rows of neither series drop out."""
    series = (F.when(F.col("eval_loss").isNotNull(), F.lit("eval"))
              .when(F.col("loss").isNotNull(), F.lit("train")))
    value = F.when(F.col("eval_loss").isNotNull(), F.col("eval_loss")).otherwise(F.col("loss"))
    return (log.select("run_id", series.alias("series"), "step", "logged_at", value.alias("value"))
            .filter(F.col("series").isNotNull()))


def loss_curves(log: DataFrame) -> DataFrame:
    """One value per (run_id, series, step): the latest logged row wins, then the larger value.

    Re-flushed copies count once and a restarted run's later values replace earlier ones.
    """
    return (loss_points(log).groupBy("run_id", "series", "step")
            .agg(F.max(F.struct("logged_at", "value"))["value"].alias("value")))


def loss_summary(curves: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Per run: first and last train loss, improvement in percent, last eval loss.

    ``runs`` (one column ``run_id``) lists runs to report even without curve points.
    """
    points = curves.select("run_id", "series", "step", "value")
    if runs is not None:
        marker = runs.select("run_id").distinct().select(
            "run_id", F.lit(None).cast("string").alias("series"), F.lit(None).cast("bigint").alias("step"),
            F.lit(None).cast("double").alias("value"))
        points = points.unionByName(marker)
    train = F.col("series") == F.lit("train")
    ev = F.col("series") == F.lit("eval")
    agg = points.groupBy("run_id").agg(
        F.min(F.when(train, F.struct("step", "value")))["value"].alias("first_loss"),
        F.max(F.when(train, F.struct("step", "value")))["value"].alias("last_loss"),
        F.max(F.when(ev, F.struct("step", "value")))["value"].alias("last_eval_loss"))
    improvement = F.when(F.col("first_loss").isNull() | (F.col("first_loss") == 0), F.lit(None).cast("double")) \
        .otherwise((F.col("first_loss") - F.col("last_loss")) / F.col("first_loss") * 100.0)
    return agg.select("run_id", "first_loss", "last_loss", improvement.alias("improvement_pct"), "last_eval_loss")


def stopping_points(curves: DataFrame) -> DataFrame:
    """Per run with evaluation values: where it should have stopped, and what training on did.

    ``best_step`` has the smallest evaluation loss (the first of equal ones; NaN is larger than any
    number). ``steps_beyond`` counts the steps trained after it, ``eval_rise`` is how much the last
    evaluation loss lies above the best, and ``gap`` how much the best lies above the latest train loss
    up to that step (null without one).
    """
    ev, train = F.col("series") == "eval", F.col("series") == "train"
    best = F.min(F.when(ev, F.struct("value", "step"))).over(Window.partitionBy("run_id"))
    until = train & (F.col("step") <= F.col("best.step"))
    runs = (curves.withColumn("best", best).where("best IS NOT NULL").groupBy("run_id")
            .agg(F.first("best").alias("best"), F.max("step").alias("_last"),
                 F.max(F.when(ev, F.struct("step", "value"))).alias("_end"),
                 F.max(F.when(until, F.struct("step", "value")))["value"].alias("train_loss")))
    rise = F.when(F.col("_end.step") == F.col("best.step"), F.lit(0.0)).otherwise(F.col("_end.value") - F.col("best.value"))
    return runs.select("run_id", F.col("best.step").alias("best_step"), F.col("best.value").alias("best_eval_loss"),
                       (F.col("_last") - F.col("best.step")).alias("steps_beyond"), rise.alias("eval_rise"),
                       "train_loss", (F.col("best.value") - F.col("train_loss")).alias("gap"))
