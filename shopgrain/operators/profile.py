"""Profiles of labelled reviews, written corpora and the retrieval index.

Every profile is an aggregation with map-side combine. Per-example statistics (quantiles,
histograms, box plots) are computed from a (group, length) -> count table first, so the
heavy step is a partial aggregation and later steps see one row per distinct length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as T
from .joins import small_side
from .sampling import SPLIT_NAMES

# ---------------------------------------------------------------------------------------------
# Labelled reviews (columns: split, category, sentiment, topic, text)


def split_counts(df: DataFrame, names: Sequence[str] = SPLIT_NAMES) -> DataFrame:
    """Rows per split, one row for every split name (0 when empty). One global aggregation."""
    counts = df.agg(*[F.count_if(F.col("split") == F.lit(s)).alias(f"c{i}") for i, s in enumerate(names)])
    pairs = F.array(*[F.struct(F.lit(s).alias("split"), F.col(f"c{i}").cast("bigint").alias("rows"))
                      for i, s in enumerate(names)])
    return counts.select(F.inline(pairs))


def _count_by(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy("split", column).agg(F.count(F.lit(1)).alias("rows"))


def category_distribution(df: DataFrame) -> DataFrame:
    """Rows per split and category."""
    return _count_by(df, "category")


def sentiment_balance(df: DataFrame) -> DataFrame:
    """Rows per split and rating sentiment."""
    return _count_by(df, "sentiment")


def topic_distribution(df: DataFrame) -> DataFrame:
    """Rows per split and detected topic."""
    return _count_by(df, "topic")


def length_stats(df: DataFrame, text: str = "text") -> DataFrame:
    """Mean, min and max characters (code points) of cleaned text per non-empty split."""
    n = F.length(F.col(text))
    return df.groupBy("split").agg(F.avg(n).alias("mean_chars"), F.min(n).cast("bigint").alias("min_chars"),
                                   F.max(n).cast("bigint").alias("max_chars"))


def eda_report(df: DataFrame, text: str = "text", names: Sequence[str] = SPLIT_NAMES,
               overall: str = "all") -> DataFrame:
    """The whole split profile from one grouping-sets aggregation, in long form.

    Rows ``(split, measure, label, value)``: 'rows' per split (0 for an empty split),
    'category', 'sentiment' and 'topic' counts, and 'mean_chars', 'min_chars', 'max_chars';
    every measure also for ``overall`` (all rows).
    """
    base = df.select("split", "category", "sentiment", "topic", F.length(F.col(text)).alias("_n"))
    dims = ["category", "sentiment", "topic"]
    sets = [["split"], *[["split", d] for d in dims], [], *[[d] for d in dims]]
    agg = base.groupingSets(sets, "split", *dims).agg(
        F.count(F.lit(1)).alias("_c"), F.sum("_n").alias("_s"), F.min("_n").alias("_mn"), F.max("_n").alias("_mx"),
        F.grouping("split").alias("_gs"), F.grouping("category").alias("_gc"),
        F.grouping("sentiment").alias("_ge"), F.grouping("topic").alias("_gt"))
    split_label = F.when(F.col("_gs") == 1, F.lit(overall)).otherwise(F.col("split"))
    whole = (F.col("_gc") == 1) & (F.col("_ge") == 1) & (F.col("_gt") == 1)
    null_label = F.lit(None).cast("string")

    def entry(measure, label, value):
        return F.struct(F.lit(measure).alias("measure"), label.alias("label"), value.cast("double").alias("value"))

    entries = (F.when(whole, F.array(entry("rows", null_label, F.col("_c")),
                                     entry("mean_chars", null_label, F.col("_s") / F.col("_c")),
                                     entry("min_chars", null_label, F.col("_mn")),
                                     entry("max_chars", null_label, F.col("_mx"))))
               .when(F.col("_gc") == 0, F.array(entry("category", F.col("category"), F.col("_c"))))
               .when(F.col("_ge") == 0, F.array(entry("sentiment", F.col("sentiment"), F.col("_c"))))
               .otherwise(F.array(entry("topic", F.col("topic"), F.col("_c")))))
    long = agg.select(split_label.alias("split"), F.inline(entries))
    # Splits without rows still report rows = 0: add a zero for every split and re-sum the
    # (tiny) result, so the input is aggregated once.
    zeros = long.sparkSession.createDataFrame(
        [(s, "rows", None, 0.0) for s in names], "split string, measure string, label string, value double")
    return (long.unionByName(zeros).groupBy("split", "measure", "label")
            .agg(F.sum("value").alias("value")))


# ---------------------------------------------------------------------------------------------
# Corpus examples (columns: line_id, split, text)


def example_features(df: DataFrame, text: str = "text") -> DataFrame:
    """Per example: ``n_chars``, keyword hits and polarity, and the first category mentioned."""
    pos = T.keyword_hits(F.col(text), T.POSITIVE_TERMS)
    neg = T.keyword_hits(F.col(text), T.NEGATIVE_TERMS)
    keep = [c for c in ("line_id", "split") if c in df.columns]
    return (df.select(*keep, F.length(F.col(text)).cast("bigint").alias("n_chars"),
                      pos.alias("positive_hits"), neg.alias("negative_hits"),
                      T.extract_category(F.col(text)).alias("category"))
            .withColumn("polarity", T.polarity_label(F.col("positive_hits"), F.col("negative_hits"))))


def polarity_distribution(features: DataFrame) -> DataFrame:
    """Examples per split and keyword polarity."""
    return features.groupBy("split", "polarity").agg(F.count(F.lit(1)).alias("examples"))


def corpus_category_counts(features: DataFrame) -> DataFrame:
    """Examples per split and mentioned category, underscores shown as spaces."""
    return (features.withColumn("category", F.replace(F.col("category"), F.lit("_"), F.lit(" ")))
            .groupBy("split", "category").agg(F.count(F.lit(1)).alias("examples")))


def length_counts(features: DataFrame, by: Sequence[str]) -> DataFrame:
    """(group..., n_chars) -> count: the reduced table later statistics read."""
    return features.groupBy(*by, "n_chars").agg(F.count(F.lit(1)).alias("_w"))


def corpus_summary(features: DataFrame) -> DataFrame:
    """Examples and mean characters per split."""
    return features.groupBy("split").agg(F.count(F.lit(1)).alias("examples"), F.avg("n_chars").alias("mean_chars"))


def length_histogram(features: DataFrame, bins: int = 50, by: Sequence[str] = ("split",)) -> DataFrame:
    """Equal-width histogram from min to max per group; last bin closed; empty bins kept."""
    by = list(by)
    counts = length_counts(features, by)
    bounds = counts.groupBy(*by).agg(F.min("n_chars").alias("_lo"), F.max("n_chars").alias("_hi"))
    bounds = small_side(bounds)
    width = F.col("_hi") - F.col("_lo")
    raw_bin = F.floor((F.lit(bins) * (F.col("n_chars") - F.col("_lo"))) / width)
    bin_of = F.when(width == 0, F.lit(0)).otherwise(F.least(F.lit(bins - 1), raw_bin)).cast("int")
    filled = (counts.join(bounds, by).withColumn("bin", bin_of)
              .groupBy(*by, "bin").agg(F.sum("_w").alias("examples")))
    grid = bounds.select(*by, "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    w = (F.col("_hi") - F.col("_lo")).cast("double")
    return (grid.join(filled, [*by, "bin"], "left")
            .select(*by, F.col("bin").cast("int").alias("bin"),
                    (F.col("_lo") + F.col("bin") * w / F.lit(bins)).alias("lo_edge"),
                    (F.col("_lo") + (F.col("bin") + 1) * w / F.lit(bins)).alias("hi_edge"),
                    F.coalesce(F.col("examples"), F.lit(0)).cast("bigint").alias("examples")))


def length_boxplot(features: DataFrame, by: Sequence[str] = ("split", "polarity")) -> DataFrame:
    """Interpolated quartiles, 1.5 IQR whiskers and outlier count per group."""
    by = list(by)
    counts = length_counts(features, by)
    q = counts.groupBy(*by).agg(
        F.percentile(F.col("n_chars"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("_w")).alias("_q"))
    q = q.select(*by, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    lo_fence, hi_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    x = F.col("n_chars")
    return (counts.join(q, by)
            .groupBy(*by, "q1", "median", "q3")
            .agg(F.min(F.when(x >= lo_fence, x)).cast("bigint").alias("lower_whisker"),
                 F.max(F.when(x <= hi_fence, x)).cast("bigint").alias("upper_whisker"),
                 F.sum(F.when((x < lo_fence) | (x > hi_fence), F.col("_w")).otherwise(0)).cast("bigint")
                 .alias("outliers")))


def corpus_profile(features: DataFrame, bins: int = 50) -> DataFrame:
    """All corpus profiles per split in long form ``(split, measure, label, value)``."""
    def long(df, measure, label, value):
        return df.select("split", F.lit(measure).alias("measure"), label.cast("string").alias("label"),
                         value.cast("double").alias("value"))

    null = F.lit(None).cast("string")
    summary = corpus_summary(features)
    box = length_boxplot(features)
    stats = ["q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"]
    box_long = box.select("split", "polarity", F.inline(F.array(*[
        F.struct(F.lit(s).alias("stat"), F.col(s).cast("double").alias("v")) for s in stats])))
    parts = [
        long(polarity_distribution(features), "polarity", F.col("polarity"), F.col("examples")),
        long(corpus_category_counts(features), "category", F.col("category"), F.col("examples")),
        long(summary, "examples", null, F.col("examples")),
        long(summary, "mean_chars", null, F.col("mean_chars")),
        long(length_histogram(features, bins), "bin", F.col("bin"), F.col("examples")),
        long(box_long, "box", F.concat(F.col("polarity"), F.lit("/"), F.col("stat")), F.col("v")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------------------------
# Reviews at scale


def approx_length_quantiles(df: DataFrame, group: str = "category", text: str = "text",
                            probabilities: Sequence[float] = (0.25, 0.5, 0.75),
                            accuracy: int = 10000) -> DataFrame:
    """Approximate length quantiles per group (rank error about 1/accuracy), one pass."""
    q = F.percentile_approx(F.length(F.col(text)), list(probabilities), accuracy)
    names = [f"q{int(round(p * 100))}" for p in probabilities]
    return (df.groupBy(group).agg(q.alias("_q"))
            .select(group, *[F.col("_q")[i].cast("bigint").alias(nm) for i, nm in enumerate(names)]))


# ---------------------------------------------------------------------------------------------
# Retrieval index (columns: source, embedding)


def index_stats(index: DataFrame) -> DataFrame:
    """Chunks per source and vector width, plus a total row with a null source."""
    return (index.rollup("source")
            .agg(F.count(F.lit(1)).alias("chunks"), F.max(F.size("embedding")).cast("int").alias("dim")))
