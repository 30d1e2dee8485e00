"""Splits, subsets, exact holdouts and previews, all keyed and reproducible."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import seeded_hash, seeded_uniform
from .ranking import SINGLE_KEY_ROWS, find_cuts

SPLIT_NAMES = ("train", "val", "test")
SPLIT_WEIGHTS = (0.8, 0.1, 0.1)
HISTOGRAM_SHIFT = 12          # 2^32 hash values -> 2^20 histogram buckets


def split_column(key, weights: Sequence[float] = SPLIT_WEIGHTS, names: Sequence[str] = SPLIT_NAMES,
                 seed: int = 42, slot: str = "split") -> Column:
    """Split name from a seeded uniform draw of the key against cumulative weights."""
    if len(weights) != len(names) or not weights:
        raise ValueError("weights and names must have the same, non-zero length")
    total = float(sum(weights))
    u = seeded_uniform(key, slot, seed)
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(round(acc, 12))
    expr = None
    for b, name in zip(bounds, names[:-1]):
        expr = F.when(u < b, F.lit(name)) if expr is None else expr.when(u < b, F.lit(name))
    return F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))


def assign_splits(df: DataFrame, key: str = "review_id", weights: Sequence[float] = SPLIT_WEIGHTS,
                  seed: int = 42, names: Sequence[str] = SPLIT_NAMES) -> DataFrame:
    """Add a ``split`` column that depends only on the seed and the key.

    A per-row hash needs no sort or shuffle, copies of a key share a split, and the
    assignment is unchanged by partitioning or reruns (unlike ``randomSplit``).
    """
    return df.withColumn("split", split_column(F.col(key), weights, names, seed))


def take_subset(df: DataFrame, n: int, order_by: Sequence[str], key: str = "line_id",
                single_key_rows: int = SINGLE_KEY_ROWS) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order; fewer than ``n`` rows is an error.

    The ``n``-th row is found by counting ranges of keys (:func:`~.ranking.find_cuts`); one filter then
    keeps what does not come after it, without a sort or a join. ``key`` must be unique.
    """
    columns = list(dict.fromkeys([*order_by, key]))
    place = F.struct(*columns)
    last = find_cuts(df.select(F.lit(0).alias("_g"), place.alias("_k")), n, single_key_rows).first() if n else None
    if last is None:
        total = df.count()
        if total < n:
            raise ValueError(f"only {total} rows, {n} requested")
        return df if n else df.limit(0)
    return df.filter(place <= F.struct(*[F.lit(last["_cut"][c]).cast(df.schema[c].dataType).alias(c) for c in columns]))


def holdout_split(df: DataFrame, key: str = "line_id", test_size: float = 0.1, seed: int = 42,
                  names: tuple[str, str] = ("train", "eval")) -> DataFrame:
    """Add ``part``: exactly ``ceil(test_size * n)`` rows get the second name, the rest the first.

    Rows are ordered by (seeded hash of the key, key); the held-out rows are the smallest.
    The cut-off is found without a global sort: a 2^20-bucket histogram of the hash locates
    the bucket holding the cut, and only that one bucket is sorted to find the exact pair.
    The key must be unique.
    """
    h = seeded_hash(F.col(key), "holdout", seed)
    keyed = df.withColumn("_h", h)
    hist = (keyed.groupBy(F.shiftright("_h", HISTOGRAM_SHIFT).alias("b")).count()
            .orderBy("b").collect())
    n = sum(row["count"] for row in hist)
    m = math.ceil(test_size * n) if test_size < 1 else int(test_size)
    train_name, eval_name = names
    if m <= 0:
        return keyed.withColumn("part", F.lit(train_name)).drop("_h")
    if m >= n:
        return keyed.withColumn("part", F.lit(eval_name)).drop("_h")
    seen = 0
    for row in hist:
        if seen + row["count"] >= m:
            bucket, rest = int(row["b"]), m - seen
            break
        seen += row["count"]
    edge = (keyed.filter(F.shiftright("_h", HISTOGRAM_SHIFT) == bucket)
            .select("_h", key).orderBy("_h", key).limit(rest)
            .agg(F.max(F.struct("_h", key)).alias("m")).collect()[0]["m"])
    cut_h, cut_k = int(edge[0]), edge[1]
    held = (F.col("_h") < cut_h) | ((F.col("_h") == cut_h) & (F.col(key) <= F.lit(cut_k)))
    return keyed.withColumn("part", F.when(held, F.lit(eval_name)).otherwise(F.lit(train_name))).drop("_h")


def preview_sample(df: DataFrame, key: str = "line_id", n: int = 1, seed: int = 42) -> DataFrame:
    """``n`` rows drawn uniformly and reproducibly: the smallest seeded hashes of the key."""
    order = seeded_hash(F.col(key), "preview", seed)
    return df.withColumn("_o", order).orderBy("_o", key).limit(n).drop("_o")

