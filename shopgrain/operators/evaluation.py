"""Model evaluation: eval prompts, extracted answers, side-by-side comparison, call health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import layouts as L
from ..functions import text as T
from .ranking import dense_number

BASE_MODEL = "base-1b-chat"
TUNED_MODEL = "tuned-1b-swot"


def eval_prompts(gens: DataFrame) -> DataFrame:
    """One row per prompt_id with its prompt and the evaluation layout."""
    return (gens.groupBy("prompt_id").agg(F.min("prompt").alias("prompt"))
            .withColumn("eval_prompt", L.format_eval_prompt(F.col("prompt"))))


def extracted_responses(gens: DataFrame) -> DataFrame:
    """Answers cut out of decoded outputs, for rows with an output."""
    return gens.filter(F.col("output").isNotNull()).select(
        "gen_id", "prompt_id", "model", T.extract_response(F.col("output")).alias("response"))


def _latest_answer(model: str):
    ok = (F.col("model") == F.lit(model)) & F.col("error").isNull() & F.col("output").isNotNull()
    return F.max(F.when(ok, F.struct("created_at", "gen_id", "output")))["output"]


def compare_responses(gens: DataFrame, base: str = BASE_MODEL, tuned: str = TUNED_MODEL) -> DataFrame:
    """Per prompt: the latest successful answer of each model, extracted, numbered by prompt_id."""
    per_prompt = gens.groupBy("prompt_id").agg(
        F.min("prompt").alias("prompt"), _latest_answer(base).alias("_b"), _latest_answer(tuned).alias("_t"))
    numbers = dense_number(gens, "prompt_id", "prompt_no")
    return per_prompt.join(numbers, "prompt_id").select(
        "prompt_no", "prompt_id", "prompt",
        T.extract_response(F.col("_b")).alias("base_response"),
        T.extract_response(F.col("_t")).alias("tuned_response"))


def generation_error_summary(gens: DataFrame) -> DataFrame:
    """Per model: calls, failed calls, prompts, answered and unanswered prompts."""
    ok = F.col("error").isNull() & F.col("output").isNotNull()
    return (gens.groupBy("model")
            .agg(F.count(F.lit(1)).alias("calls"), F.count("error").alias("failed"),
                 F.count_distinct("prompt_id").alias("prompts"),
                 F.count_distinct(F.when(ok, F.col("prompt_id"))).alias("answered"))
            .withColumn("unanswered", F.col("prompts") - F.col("answered"))
            .select("model", "calls", "failed", "prompts", "answered", "unanswered"))


def tuning_effect(gens: DataFrame) -> DataFrame:
    """Per model: answered prompts and how many answers are empty, hold a Markdown heading or repeat.

    A prompt's answer is the latest successful one. An answer repeats when the model gave the very
    same non-empty text to another prompt too. Models without answers have a row of zeros.
    """
    ok = F.col("error").isNull() & F.col("output").isNotNull()
    last = F.max(F.when(ok, F.struct("created_at", "gen_id", "output")))["output"]
    texts = (gens.groupBy("model", "prompt_id").agg(last.alias("_o"))
             .groupBy("model", T.extract_response(F.col("_o")).alias("answer")).agg(F.count("*").alias("n")))

    def answers(which):
        return F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
    text = F.col("answer")
    return texts.groupBy("model").agg(
        answers(text.isNotNull()).alias("answers"), answers(text == "").alias("empty"),
        answers(text.rlike("(^|\n)#{1,6} ")).alias("structured"),
        answers((text != "") & (F.col("n") > 1)).alias("repeated"),
        (F.sum(F.length(text) * F.col("n")) / F.sum(F.when(text.isNotNull(), F.col("n")))).alias("mean_chars"))
