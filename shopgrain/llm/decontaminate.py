"""Find passages of a benchmark in a corpus: SimHash windows, a Hamming index, exact comparison.

1. *Windows.* A window has the length of an item. One that reaches the similarity threshold shares
   most of the item's shingle weight, so it must contain one of the item's heaviest shingles (those
   that together outweigh what may be missing). Windows are laid where such a shingle occurs, in
   line with the item; no other window could pass the last step.
2. *SimHash.* Each window and item gets a 64-bit fingerprint of its words.
3. *Multi-index.* Fingerprints are cut into one block more than bits may differ, so any two within
   the radius agree in some block; they meet there and their Hamming distance is checked.
4. *Comparison.* Pairs that are left are compared by the exact weighted similarity of their
   shingles, a shingle's weight being its length in characters.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import small_side
from .storage import stored

SHINGLE = 5
BLANKS = " \t\n\x0b\f\r"
#: Largest Hamming distance of two fingerprints that are compared. A window at the similarity
#: threshold differs by about 8 of 64 bits on average, an unrelated one by 32.
RADIUS = 12


def split_words(text: Column) -> Column:
    """Lower-cased words of a text; a null or blank text has one empty word."""
    return F.split(F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(BLANKS)), "[ \\t-\\r]+")


def shingle_list(words: Column) -> Column:
    """Distinct runs of five words, joined by spaces; none if there are fewer."""
    starts = F.when(F.size(words) >= SHINGLE, F.sequence(F.lit(1), F.size(words) - (SHINGLE - 1))).otherwise(F.array())
    return F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice(words, i, SHINGLE), " ")))


def simhash(words: Column) -> Column:
    """64-bit fingerprint: a bit is set if most words' hashes have it."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def bit(b: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, b).cast("int"))
        return F.when(ones * 2 > F.size(words), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))
    return F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(63)), bit), F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))


def blocks(fingerprint: Column, radius: int = RADIUS) -> Column:
    """The fingerprint's ``radius`` + 1 blocks, each with its place."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    return F.array(*[F.struct(F.lit(i).alias("place"), F.shiftrightunsigned(fingerprint, a)
                              .bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("bits"))
                     for i, (a, b) in enumerate(zip(edges, edges[1:]))])


def weight(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0), lambda n, s: n + F.length(s))


def anchors(items: DataFrame, threshold: float) -> DataFrame:
    """Of each item the heaviest shingles that outweigh what a similar window may lack."""
    rows = (items.select("item", "words", F.size("words").alias("length"), F.posexplode("words").alias("offset", "w"))
            .where(F.col("offset") <= F.col("length") - SHINGLE)
            .select("item", "length", "offset", F.array_join(F.slice("words", F.col("offset") + 1, SHINGLE), " ").alias("shingle"))
            .withColumn("key", shingle_key([F.get(F.split("shingle", " "), F.lit(i)) for i in range(SHINGLE)]))
            .withColumn("weight", F.length("shingle")))
    per_item = Window.partitionBy("item")
    heavier = per_item.orderBy(F.desc("weight"), "offset").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("before", F.coalesce(F.sum("weight").over(heavier), F.lit(0)))
            .withColumn("all", F.sum("weight").over(per_item))
            .where(F.col("before") <= (1 - threshold) * F.col("all"))
            .select("key", "offset", "length").distinct())


def shingle_key(words: list[Column]) -> Column:
    return F.xxhash64(*words)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, radius: int = RADIUS,
                            id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                            item_text_col: str = "text") -> DataFrame:
    """Where documents hold benchmark items: id, item id, ``word`` (place), ``n_words``, ``similarity``.

    One row per document and item found in it, with the most similar window. Null and empty texts
    hold nothing, and items of fewer than five words are never found, as ordinary text is full of
    them. Rows without an id are left out; repeated rows count once. Further columns are ignored.
    """
    items = (benchmark.select(F.col(item_col).alias("item"), split_words(F.col(item_text_col)).alias("words"))
             .where(F.size("words") >= SHINGLE).distinct())
    texts = (docs.where(F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("id"), split_words(F.col(text_col)).alias("words")))
    # An outer explode keeps the split from being worked out a second time for a filter.
    places = texts.select("id", "words", F.posexplode_outer("words").alias("at", "w"))
    key = shingle_key(["w", *(F.get("words", F.col("at") + i) for i in range(1, SHINGLE))])
    begin = F.greatest(F.col("at") - F.col("offset"), F.lit(0))
    # Stored before anything else is worked out: this stage then runs as one piece of generated code,
    # in which the words of a text are cut where a key matches and never copied per position.
    windows = stored(places.withColumn("key", key).join(small_side(anchors(items, threshold)), "key")
                     .select("id", begin.alias("word"), F.slice("words", begin + 1, F.col("length")).alias("window"))
                     .distinct(), "windows").withColumn("print", simhash("window"))

    def indexed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("block", F.explode(blocks(F.col("print"), radius)))
    items = indexed(items.withColumn("print", simhash("words"))).select("item", "words", "block", F.col("print").alias("other"))
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= radius
    pairs = (indexed(windows).join(small_side(items), "block").where(near)
             .select("id", "word", "item", "window", "words").distinct())
    pairs = (pairs.withColumn("a", shingle_list(F.col("window"))).withColumn("b", shingle_list(F.col("words")))
             .withColumn("similarity", weight(F.array_intersect("a", "b")) / F.greatest(weight(F.array_union("a", "b")), F.lit(1))))
    best = F.max(F.struct("similarity", (-F.col("word")).alias("back"), F.size("window").alias("n_words"))).alias("best")
    return (pairs.where(F.col("similarity") >= threshold).groupBy("id", "item").agg(best)
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), (-F.col("best.back")).alias("word"),
                    "best.n_words", "best.similarity"))
