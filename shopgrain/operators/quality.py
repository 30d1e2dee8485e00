"""Data-quality reports: corpus duplicates and split leakage, review resubmissions, late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import detect_topic, effective_rating, normalize_text, rating_sentiment
from .joins import keep, small_side


def corpus_duplicates(examples: DataFrame) -> DataFrame:
    """Per split: examples, distinct texts, repeated examples, and texts also found in another split.

    Texts are grouped by (text hash, text), so long texts are compared exactly without a
    pairwise step; a text shared across splits is a leak between training and evaluation.
    """
    per_text = (examples.groupBy("split", F.xxhash64("text").alias("_h"), "text")
                .agg(F.count(F.lit(1)).alias("_n")))
    spread = per_text.groupBy("_h", "text").agg(F.count_distinct("split").alias("_splits"))
    return (per_text.join(spread, ["_h", "text"])
            .groupBy("split")
            .agg(F.sum("_n").cast("bigint").alias("examples"),
                 F.count(F.lit(1)).cast("bigint").alias("distinct_texts"),
                 F.sum(F.col("_n") - 1).cast("bigint").alias("repeated_examples"),
                 F.count_if(F.col("_splits") > 1).cast("bigint").alias("texts_in_other_splits")))


def review_resubmissions(reviews: DataFrame) -> DataFrame:
    """Groups of review ids with the same reviewer, product and cleaned text.

    One row per group with more than one distinct review id: user_id, parent_asin, the number
    of ids, the first id (earliest review_ts, then smallest id) and the latest id. Copies of
    one review id count once. No pairs are formed, so a very active reviewer is just a group.
    """
    distinct = (reviews.filter(F.col("text").isNotNull())
                .select("review_id", "user_id", "parent_asin", "review_ts",
                        normalize_text(F.col("text")).alias("_t"))
                .dropDuplicates(["review_id"]))
    return (distinct.groupBy("user_id", "parent_asin", F.xxhash64("_t").alias("_h"), "_t")
            .agg(F.count(F.lit(1)).alias("ids"),
                 F.min(F.struct("review_ts", "review_id"))["review_id"].alias("first_review_id"),
                 F.max(F.struct("review_ts", "review_id"))["review_id"].alias("latest_review_id"))
            .filter(F.col("ids") > 1)
            .select("user_id", "parent_asin", F.col("ids").cast("bigint").alias("ids"),
                    "first_review_id", "latest_review_id"))


def late_arrivals(reviews: DataFrame, late_days: int = 30) -> DataFrame:
    """Per category: distinct reviews, how many arrived more than ``late_days`` after writing,
    their share, and the longest delay in days."""
    distinct = reviews.select("review_id", "category", "review_ts", "loaded_at").dropDuplicates(["review_id"])
    delay = (F.unix_micros("loaded_at") - F.unix_micros("review_ts")) / F.lit(86400.0 * 1e6)
    return (distinct.withColumn("_d", delay).groupBy("category")
            .agg(F.count(F.lit(1)).cast("bigint").alias("reviews"),
                 F.count_if(F.col("_d") > late_days).cast("bigint").alias("late"),
                 F.max("_d").alias("max_delay_days"))
            .withColumn("late_share", F.col("late") / F.col("reviews"))
            .select("category", "reviews", "late", "late_share", "max_delay_days"))


def rating_field_report(fields: DataFrame) -> DataFrame:
    """Per category: non-blank lines and how many carry rating, overall, both or neither keys.

    ``fields`` is the output of ``sources.reviews.line_fields``.
    """
    r, o = F.col("has_rating_key"), F.col("has_overall_key")
    return fields.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(r & ~o).cast("bigint").alias("rating_only"),
        F.count_if(o & ~r).cast("bigint").alias("overall_only"),
        F.count_if(r & o).cast("bigint").alias("both"),
        F.count_if(~r & ~o).cast("bigint").alias("neither"))


def complaint_trends(reviews: DataFrame) -> DataFrame:
    """Per category, topic and month (UTC): reviews, negative ones, their share and the share a month before.

    Each review id with text counts once, in the month it was written. ``previous_share`` is null
    when the month before has no reviews.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("review_ts") / 86400).cast("int"))
    labelled = reviews.filter(F.col("text").isNotNull()).select(
        "review_id", "category", detect_topic(normalize_text("text")).alias("topic"),
        F.trunc(day, "month").alias("month"), rating_sentiment(effective_rating()).alias("sentiment"))
    months = (labelled.dropDuplicates(["review_id"]).groupBy("category", "topic", "month")
              .agg(F.count("*").alias("reviews"), F.count_if(F.col("sentiment") == "negative").alias("negative"))
              .withColumn("negative_share", F.col("negative") / F.col("reviews")))
    before = Window.partitionBy("category", "topic").orderBy("month")
    adjacent = F.lag("month").over(before) == F.add_months("month", -1)
    return months.withColumn("previous_share", F.when(adjacent, F.lag("negative_share").over(before)))


def category_themes(reviews: DataFrame, top: int = 20) -> DataFrame:
    """Per category, the ``top`` words that most set positive reviews apart from negative ones, and the reverse.

    A word is a run of letters in the cleaned text and counts once per review; each review id with text
    counts once. ``side`` is 'strength' for words with a larger share of the positive reviews, else
    'weakness'. Shares are compared as whole numbers, so ties are exact; they go by word. Categories
    without positive or without negative reviews have no rows.
    """
    rated = (reviews.filter(F.col("text").isNotNull())
             .select("review_id", "category", normalize_text("text").alias("text"), rating_sentiment(effective_rating()).alias("sentiment"))
             .filter("sentiment != 'neutral'").dropDuplicates(["review_id"]))
    positive, negative = F.count_if(F.col("sentiment") == "positive"), F.count_if(F.col("sentiment") == "negative")
    # The empty word stands for the review itself, so one pass counts words and reviews.
    words = F.array_union(F.array(F.lit("")), F.regexp_extract_all("text", F.lit(r"\p{L}+"), 0))
    counts = keep(rated.select("category", "sentiment", F.explode(words).alias("word")).groupBy("category", "word")
                  .agg(positive.alias("_p"), negative.alias("_n")))
    totals = counts.where("word = '' AND _p > 0 AND _n > 0").select(F.col("category").alias("_c"), F.col("_p").alias("_all_p"),
                                                                   F.col("_n").alias("_all_n"))
    lead = F.col("_p") * F.col("_all_n") - F.col("_n") * F.col("_all_p")
    rows = (counts.where("word != ''").join(small_side(totals), F.col("category").eqNullSafe(F.col("_c")))
            .withColumn("_lead", lead).where("_lead != 0")
            .withColumn("side", F.when(F.col("_lead") > 0, "strength").otherwise("weakness")))
    place = F.row_number().over(Window.partitionBy("category", "side").orderBy(F.abs("_lead").desc(), "word"))
    return (rows.withColumn("rank", place).where(F.col("rank") <= top)
            .select("category", "side", "rank", "word", (F.col("_p") / F.col("_all_p")).alias("positive_share"),
                    (F.col("_n") / F.col("_all_n")).alias("negative_share")))


def split_stability(splits: DataFrame) -> DataFrame:
    """Per corpus run but the first: review ids it shares with the run before, and how many changed split.

    A review that one of the two runs wrote to several splits counts as changed. Any change lets
    training examples leak into evaluation.
    """
    runs = splits.agg(F.array_sort(F.collect_set("run_id")).alias("_r"))  # one short name per run
    steps = small_side(runs.select(F.posexplode("_r").alias("_i", "run_id"), "_r").filter("_i > 0")
                       .select("run_id", F.col("_r")[F.col("_i") - 1].alias("previous_run")))
    sides = steps.select("*", F.explode(F.array("run_id", "previous_run")).alias("_side"))
    shared = (splits.withColumnRenamed("run_id", "_side").join(F.broadcast(sides), "_side")
              .groupBy("run_id", "review_id")
              .agg((F.min("_side") != F.max("_side")).alias("_both"), (F.min("split") != F.max("split")).alias("_moved"))
              .filter("_both").groupBy("run_id")
              .agg(F.count("*").alias("_n"), F.count_if("_moved").alias("_m")))
    return steps.join(shared, "run_id", "left").select(
        "run_id", "previous_run", F.coalesce("_n", F.lit(0)).alias("shared_ids"),
        F.coalesce("_m", F.lit(0)).alias("changed_ids"), (F.col("_m") / F.col("_n")).alias("changed_share"))


def distance_profile(questions: DataFrame, nearest: DataFrame, far: float = 1.0) -> DataFrame:
    """Per session: questions, those farther than ``far`` from every stored chunk, and the farthest one.

    ``questions``: query_id, session_id, query. ``nearest``: query_id and the ``distance`` of its
    nearest chunk.
    """
    return (questions.join(nearest.select("query_id", "distance"), "query_id").groupBy("session_id")
            .agg(F.count("*").alias("questions"), F.count_if(F.col("distance") > far).alias("far_questions"),
                 F.avg("distance").alias("mean_distance"), F.max("distance").alias("max_distance"),
                 F.max_by("query", "distance").alias("farthest_query")))
