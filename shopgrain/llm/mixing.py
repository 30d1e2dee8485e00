"""Mix sources to target weights, by whole copies and Pareto order sampling.

Each source gets a target in words. If that is more than the source holds, every document is taken
once (or more often) for certain. What is still missing is sampled without replacement: a document's
inclusion probability ``p`` is proportional to its preference, at most 1, and such that the expected
words are those missing. It draws a uniform number ``u`` from a hash of its content and ranks by the
odds ``u / (1 - u)`` divided by ``p / (1 - p)``. Documents are taken in this order until the target is
reached, so the sample has a fixed size in words and reruns agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import small_side
from ..session import ship_package
from .storage import stored
from .words import IS_SEPARATOR, over_texts, text_bytes

#: Ranks are cut into so many steps per source; only documents of one step are put in exact order.
STEPS = 1 << 14
#: Preferences are rounded to so many steps per power of e, which leaves few different ones to add up.
PREFERENCE_STEPS = 32


def count_words(batch: pa.RecordBatch) -> np.ndarray:
    data, at = text_bytes(batch.column("text"))
    begins = ~IS_SEPARATOR[data]
    begins[1:] &= IS_SEPARATOR[data[:-1]]
    edges = at[:-1][at[:-1] < len(data)]
    begins[edges] = ~IS_SEPARATOR[data[edges]]
    return np.diff(np.concatenate([[0], np.cumsum(begins)])[at])


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size`` (one row per source).

    Sources, by code point with null last, get the weights in turn. Together they are to give
    ``share`` times all words; none gives more than ``most`` times its own, and what that leaves is
    shared among the others by weight.
    """
    in_turn = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(in_turn) - 1) % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("top", F.col("source_size") * F.lit(float(most)))
    # If the k sources that fill first are full, the rest share B - their tops. The level is the
    # largest such share per weight, because every other split promises too much.
    later = Window.orderBy(F.col("top") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total, tops = F.sum("source_size").over(everything), F.sum("top").over(everything)
    level = (total * F.lit(float(share)) - (tops - F.sum("top").over(later))) / F.sum("weight").over(later)
    rows = rows.withColumn("level", level)
    return (rows.withColumn("target", F.least("top", F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "target"))


def inclusion_factors(classes: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``factor`` to ``sources``: a document is sampled with probability ``least(1, factor * liking)``.

    ``classes`` has the ``words`` of each ``source`` and ``liking``. If the best-liked classes are taken
    for certain, the others share what is still missing. Every such split promises at least the words that
    the right one does, so the largest factor of all splits is the right one.
    """
    before = Window.partitionBy("source").orderBy(F.desc("liking")).rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.partitionBy("source").orderBy(F.desc("liking")).rowsBetween(0, Window.unboundedFollowing)
    left = F.col("missing") - F.coalesce(F.sum("words").over(before), F.lit(0))
    worth = F.sum(F.col("words") * F.col("liking")).over(rest)
    return (classes.join(sources, classes["source"].eqNullSafe(sources["source"])).drop(classes["source"])
            .withColumn("factor", F.when(worth > 0, left / F.greatest(worth, F.lit(1e-300))))
            .groupBy(*sources.columns).agg(F.coalesce(F.max("factor"), F.lit(0.0)).alias("factor")))


def content_draw(seed: int, id_col: str, text_col: str) -> Column:
    """A document's random number: 64 bits that depend on the seed, its id and its text only."""
    return F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                preference: Column | None = None, seed: int = 0, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Per row of ``docs``: id, ``size`` (words), ``source_size``, ``target``, ``taken``, ``copies``, ``draw``.

    ``copies`` says how often the mix takes the document and ``taken`` is that times its size. Each
    source's taken words differ from its target by half a document at most. ``preference`` is a
    positive number per document; by default the square root of its length, as longer texts teach more
    context. A null source is a source of its own; null and
    empty texts have size 0 and are never sampled. Repeated rows count each for itself, and further
    columns are ignored.
    """
    ship_package(docs.sparkSession)
    text = F.col(text_col)
    liking = F.sqrt(F.greatest(F.length(text), F.lit(1))) if preference is None else preference.cast("double")
    liking = F.coalesce(F.exp(F.round(F.log(liking) * PREFERENCE_STEPS) / PREFERENCE_STEPS), F.lit(1.0))

    def measure(batch):
        columns = [batch.column(c) for c in ("id", "source", "liking", "draw")]
        return pa.record_batch([*columns, pa.array(count_words(batch))], names=["id", "source", "liking", "draw", "size"])
    rows = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), liking.alias("liking"),
                        content_draw(seed, id_col, text_col).alias("draw"), text.alias("text"))
            .mapInArrow(over_texts(measure), "id long, source string, liking double, draw long, size long"), "mix-sizes")

    classes = stored(rows.groupBy("source", "liking").agg(F.sum("size").alias("words")), "mix-classes")
    sources = source_targets(classes.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    size = F.greatest("source_size", F.lit(1))
    sources = (sources.withColumn("whole", F.floor(F.col("target") / size + 1e-9))
               .withColumn("missing", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))))
    sources = stored(inclusion_factors(classes, sources), "mix-sources")  # one row per source

    u = (F.shiftrightunsigned("draw", 11) + 0.5) / F.lit(float(1 << 53))
    p = F.greatest(F.least(F.col("factor") * F.col("liking"), F.lit(1.0)), F.lit(1e-12))
    odds = u / (1 - u) * (1 - p) / p
    factors = small_side(sources.select(F.col("source").alias("origin"), "factor"))
    rows = (rows.join(factors, F.col("source").eqNullSafe(F.col("origin"))).withColumn("rank", odds / (1 + odds))
            .withColumn("step", F.least(F.floor(F.col("rank") * STEPS), F.lit(STEPS - 1)).cast("int"))
            .drop("liking", "origin", "factor"))
    steps = stored(rows.groupBy("source", "step").agg(F.sum("size").alias("words")), "mix-steps")
    so_far = Window.partitionBy("source").orderBy("step")
    edge = (steps.join(sources, steps["source"].eqNullSafe(sources["source"])).drop(steps["source"])
            .withColumn("upto", F.sum("words").over(so_far)).where("upto >= missing")
            .groupBy("source", "source_size", "target", "whole", "missing")
            .agg(F.min(F.struct("step", (F.col("upto") - F.col("words")).alias("before"))).alias("edge")))
    plan = small_side(edge.withColumnRenamed("source", "origin"))  # one row per source
    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("origin")), "left")

    at_edge = F.col("step") == F.col("edge.step")
    order = Window.partitionBy("source").orderBy("rank", "draw", "id")
    edge_rows = rows.where(at_edge).withColumn("reached", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    fits = F.col("edge.before") + F.col("reached") - F.col("size") / 2 <= F.col("missing")
    chosen = (edge_rows.withColumn("more", fits.cast("int")).drop("reached")
              .unionByName(rows.where(~at_edge).withColumn("more", (F.col("step") < F.col("edge.step")).cast("int"))))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("more")).otherwise(0).cast("int")
    return (chosen.withColumn("copies", copies)
            .select(F.col("id").alias(id_col), "size", F.col("source_size").cast("long").alias("source_size"),
                    "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"), "copies", "draw"))


def mixed_documents(docs: DataFrame, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                    **options) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: left out, once or repeated. See :func:`mix_sources`.

    Rows with the same id and text share what the mix plans for all of them. ``docs`` may have columns
    of any name.
    """
    plan = (mix_sources(docs, seed=seed, id_col=id_col, text_col=text_col, **options)
            .groupBy("draw").agg(F.sum("copies").alias("copies"), F.count("*").alias("alike")).where("copies > 0"))
    rows = (docs.select(F.struct("*").alias("row"), content_draw(seed, id_col, text_col).alias("draw"))
            .join(small_side(plan), "draw"))
    place = F.row_number().over(Window.partitionBy("draw").orderBy("draw"))
    rows = rows.where("alike = 1").withColumn("place", F.lit(1)).unionByName(rows.where("alike > 1").withColumn("place", place))
    times = F.expr("int(copies div alike + int(place <= copies % alike))")
    return rows.withColumn("copy", F.explode(F.array_repeat(F.lit(0), times))).select("row.*")
