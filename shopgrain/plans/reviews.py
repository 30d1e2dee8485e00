"""Review preparation and profiling over the ``reviews`` and ``prompt_templates`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as T
from ..functions.reports import (REPORTS, ReportInputs, brief_report, render_report_for, risk_level,
                                 trend_label)
from ..operators import prepare, profile, sampling
from ..sources.tables import read_table

SEED = 42


def reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reviews")


def cleaned(spark: SparkSession, root: str) -> DataFrame:
    """clean_reviews over the whole table, keeping the rating columns for labelling."""
    return prepare.clean_reviews(reviews(spark, root).select("review_id", "category", "text", "rating", "overall"))


def labelled(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned reviews with topic, sentiment and the seeded split."""
    df = prepare.label_reviews(cleaned(spark, root))
    return sampling.assign_splits(df, "review_id", seed=SEED)


def inputs(spark: SparkSession, root: str) -> DataFrame:
    """generation_inputs: cleaned, topic-labelled reviews turned into rendering inputs."""
    df = cleaned(spark, root).withColumn("topic", T.detect_topic("text"))
    return prepare.generation_inputs(df)


def report_inputs(df: DataFrame) -> ReportInputs:
    return ReportInputs(key=F.col("review_id"), category=F.col("category"), topic=F.col("topic"),
                        quote=F.col("quote"), stars=F.col("stars"), seed=SEED)


# --- row-level rules -------------------------------------------------------------------------

def run_clean_reviews(spark, root):
    """Reviews with text, trimmed of spaces and lower-cased (review_id, category, text)."""
    return cleaned(spark, root).select("review_id", "category", "text")


def run_detect_topic(spark, root):
    """Topic of each cleaned review from the ordered keyword rules."""
    return cleaned(spark, root).select("review_id", T.detect_topic("text").alias("topic"))


def run_rating_sentiment(spark, root):
    """Sentiment of each review with text, from rating (or overall when rating is null)."""
    df = prepare.drop_null_text(reviews(spark, root))
    return df.select("review_id", T.rating_sentiment(T.effective_rating("rating", "overall")).alias("sentiment"))


def run_generation_inputs(spark, root):
    """Rendering inputs per cleaned review: whole stars, category, topic, context and quote."""
    return inputs(spark, root)


def run_context_snippet(spark, root):
    """First 400 characters of each cleaned review, the instruction's context."""
    return cleaned(spark, root).select("review_id", T.context_snippet("text").alias("context"))


def run_quote_snippet(spark, root):
    """One-line quote of each cleaned review, at most 40 characters plus an ellipsis."""
    return cleaned(spark, root).select("review_id", T.quote_snippet("text").alias("quote"))


def run_cap_per_category(spark, root, n: int = 10000):
    """First n reviews per category by review_id, counted before null texts are dropped."""
    capped = prepare.cap_per_category(reviews(spark, root).select("review_id", "category", "text"), n=n)
    return prepare.drop_null_text(capped)


# --- splits and profiles ---------------------------------------------------------------------

def run_assign_splits(spark, root):
    """Seeded train/val/test split of every labelled review id."""
    return labelled(spark, root).select("review_id", "split").dropDuplicates(["review_id"])


def run_split_counts(spark, root):
    """Labelled reviews per split, zero for an empty split."""
    return profile.split_counts(labelled(spark, root))


def run_category_distribution(spark, root):
    """Labelled reviews per split and category."""
    return profile.category_distribution(labelled(spark, root))


def run_sentiment_balance(spark, root):
    """Labelled reviews per split and sentiment."""
    return profile.sentiment_balance(labelled(spark, root))


def run_topic_distribution(spark, root):
    """Labelled reviews per split and topic."""
    return profile.topic_distribution(labelled(spark, root))


def run_length_stats(spark, root):
    """Mean, shortest and longest cleaned review per split, in characters."""
    return profile.length_stats(labelled(spark, root))


def run_eda_report(spark, root):
    """The whole split profile (counts and length statistics) per split and overall."""
    return profile.eda_report(labelled(spark, root))


def run_approx_length_quantiles(spark, root):
    """Approximate quartiles of cleaned review length per category, in one pass."""
    return profile.approx_length_quantiles(cleaned(spark, root))


# --- seeded choices and reports ----------------------------------------------------------------

def templates(spark, root):
    return prepare.load_templates(read_table(spark, root, "prompt_templates"))


def run_task_assignment(spark, root):
    """One uniformly drawn instruction template per review id."""
    ids = cleaned(spark, root).select("review_id").dropDuplicates(["review_id"])
    return prepare.task_assignment(ids, templates(spark, root), seed=SEED)


def run_risk_level(spark, root):
    """Risk level of the threats report per review id."""
    df = inputs(spark, root).dropDuplicates(["review_id"])
    return df.select("review_id", "stars", risk_level(F.col("stars"), F.col("review_id"), SEED).alias("risk_level"))


def run_trend_label(spark, root):
    """Trend label of the forecast report per review id."""
    df = inputs(spark, root).dropDuplicates(["review_id"])
    return df.select("review_id", "stars", trend_label(F.col("stars"), F.col("review_id"), SEED).alias("trend_label"))


def _report(spark, root, task_type):
    df = inputs(spark, root)
    return df.select("review_id", render_report_for(task_type, report_inputs(df)).alias("report"))


def run_swot_report(spark, root):
    """Full SWOT report per review."""
    return _report(spark, root, "full_swot")


def run_risk_report(spark, root):
    """Threat assessment report per review."""
    return _report(spark, root, "swot_threats")


def run_strengths_report(spark, root):
    """Strengths audit report per review."""
    return _report(spark, root, "swot_strengths")


def run_competitor_report(spark, root):
    """Competitor gap report per review."""
    return _report(spark, root, "competitor_compare")


def run_trend_report(spark, root):
    """Market trend forecast per review."""
    return _report(spark, root, "trend_prediction")


def run_brief_report(spark, root):
    """Fallback strategic brief per review."""
    df = inputs(spark, root)
    return df.select("review_id", brief_report(report_inputs(df)).alias("report"))


def run_generate_examples(spark, root):
    """One rendered instruction example per labelled review."""
    return prepare.generate_examples(inputs(spark, root), templates(spark, root), seed=SEED)


assert set(REPORTS) == {"full_swot", "swot_threats", "swot_strengths", "competitor_compare", "trend_prediction"}
