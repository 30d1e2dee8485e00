"""Evaluation and training-report jobs over ``generations`` and ``train_log``."""

from __future__ import annotations

import os
from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import layouts as L
from ..functions import text as T
from ..models.standins import echo_generator
from ..operators import evaluation as E
from ..operators import inference
from ..operators import training as TR
from ..operators.ranking import dense_number
from ..session import work_folder
from ..sources.tables import read_table


def generations(spark, root) -> DataFrame:
    return read_table(spark, root, "generations")


def train_log(spark, root) -> DataFrame:
    return read_table(spark, root, "train_log")


def run_extract_response(spark, root):
    """Answer text cut out of each decoded output."""
    return E.extracted_responses(generations(spark, root))


def run_format_eval_prompt(spark, root):
    """Evaluation layout of each distinct prompt."""
    return E.eval_prompts(generations(spark, root))


def run_compare_responses(spark, root):
    """Latest successful answers of both models side by side per prompt."""
    return E.compare_responses(generations(spark, root))


def run_generation_error_summary(spark, root):
    """Calls, failures and unanswered prompts per model."""
    return E.generation_error_summary(generations(spark, root))


def run_tuning_effect_report(spark, root):
    """What fine-tuning changed: empty, structured and repeated answers and their length per model."""
    return E.tuning_effect(generations(spark, root))


def run_loss_curves(spark, root):
    """Train and eval loss per run and step, restarts and re-flushes resolved."""
    return TR.loss_curves(train_log(spark, root))


def run_loss_summary(spark, root):
    """First and last train loss, improvement and last eval loss per run."""
    log = train_log(spark, root)
    return TR.loss_summary(TR.loss_curves(log), runs=log.select("run_id"))


def run_stopping_point_report(spark, root):
    """Where each training run should have stopped, by its evaluation loss."""
    return TR.stopping_points(TR.loss_curves(train_log(spark, root)))


def training_report_job(spark, log: DataFrame, out: str) -> DataFrame:
    """Write ``<out>/curves`` and ``<out>/summary``; returns the summary read back."""
    curves_path, summary_path = os.path.join(out, "curves"), os.path.join(out, "summary")
    TR.loss_curves(log).write.mode("overwrite").parquet(curves_path)
    curves = spark.read.parquet(curves_path)
    TR.loss_summary(curves, runs=log.select("run_id")).write.mode("overwrite").parquet(summary_path)
    return spark.read.parquet(summary_path)


def run_training_report_job(spark, root):
    """Write curves and summary tables into a fresh work folder; returns the summary."""
    return training_report_job(spark, train_log(spark, root), work_folder(spark, "training-report"))


def model_comparison_job(spark, gens: DataFrame, base_factory, tuned_factory, out: str) -> DataFrame:
    """Run every evaluation prompt through two models and line up the extracted answers.

    Raw answers of each model are written under ``out`` once and read back before they are
    joined, so task retries cannot produce a second answer. A failed call gives a null
    answer for that model and an error text naming it.
    """
    prompts = E.eval_prompts(gens)
    paths = {}
    for name, factory, params in (("base", base_factory, {"max_new_tokens": 150, "temperature": 0.7}),
                                  ("tuned", tuned_factory, {"max_new_tokens": 200, "temperature": 0.1})):
        path = os.path.join(out, name)
        inference.batch_generate(prompts, "eval_prompt", factory, keep=("prompt_id",), **params) \
            .write.mode("overwrite").parquet(path)
        paths[name] = path
    base = spark.read.parquet(paths["base"]).select("prompt_id", F.col("response").alias("_b"),
                                                    F.col("error").alias("_be"))
    tuned = spark.read.parquet(paths["tuned"]).select("prompt_id", F.col("response").alias("_t"),
                                                      F.col("error").alias("_te"))
    numbers = dense_number(prompts, "prompt_id", "prompt_no")
    error = F.concat_ws("; ", F.when(F.col("_be").isNotNull(), F.concat(F.lit("base: "), F.col("_be"))),
                        F.when(F.col("_te").isNotNull(), F.concat(F.lit("tuned: "), F.col("_te"))))
    return (prompts.join(base, "prompt_id").join(tuned, "prompt_id").join(numbers, "prompt_id")
            .select("prompt_no", "prompt_id", "prompt",
                    F.when(F.col("_be").isNull(), T.extract_response(F.col("_b"))).alias("base_response"),
                    F.when(F.col("_te").isNull(), T.extract_response(F.col("_t"))).alias("tuned_response"),
                    F.when(F.length(error) > 0, error).alias("error")))


def run_model_comparison_job(spark, root, base_factory=None, tuned_factory=None):
    """Run every evaluation prompt through two models and line up the answers."""
    return model_comparison_job(spark, generations(spark, root), base_factory or echo_generator(),
                                tuned_factory or echo_generator(), work_folder(spark, "model-comparison"))


def resume_generation_job(prompts: DataFrame, answered: DataFrame, models: dict[str, Callable], store: str,
                          **params) -> DataFrame:
    """Finish an interrupted evaluation run: ask each model only the prompts it has not answered yet.

    ``answered`` holds earlier calls (model, prompt, output, error, created_at, gen_id); of those that
    succeeded, the latest counts. ``models`` maps a model's name to what makes its generator. New answers
    are written under ``store`` while the run goes on, so a run that stops again loses none, and the next
    one asks only what is open or failed. Returns model, prompt, asked, response and error for every
    model and distinct ``prompt``; ``response`` is the answer alone, null if the call failed.
    """
    texts = prompts.select("prompt").distinct()
    known = (answered.where("error IS NULL AND output IS NOT NULL").groupBy("model", "prompt")
             .agg(F.max(F.struct("created_at", "gen_id", "output"))["output"].alias("response"))
             .select("model", "prompt", F.lit(False).alias("asked"), "response", F.lit(None).cast("string").alias("error")))
    rows = known.where(F.col("model").isin(list(models))).join(texts, "prompt", "left_semi")
    for model, factory in models.items():
        todo = texts.join(known.where(F.col("model") == model), "prompt", "left_anti")
        new = inference.generate_stored(todo.withColumn("_layout", L.format_eval_prompt(F.col("prompt"))), "_layout", factory,
                                        os.path.join(store, quote(model, safe="")), **params)
        rows = rows.unionByName(new.select(F.lit(model).alias("model"), "prompt", F.lit(True).alias("asked"), "response", "error"))
    return rows.select("model", "prompt", "asked", T.extract_response(F.col("response")).alias("response"), "error")
