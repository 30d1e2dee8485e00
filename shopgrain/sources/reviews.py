"""Raw review JSON lines: per-category fields, category loading report, and file readers.

Review files arrive as one directory per category, and categories use different field
names (``rating`` or ``overall`` for the stars). A category's fields are the keys present in
any of its lines, which is what schema inference over that directory would find.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from ..functions.text import strip_whitespace
from ..operators.joins import small_side
from .json_fields import has_member, number_member, parse_line, string_member

log = logging.getLogger(__name__)


def non_blank(df: DataFrame, line: str = "line") -> DataFrame:
    return df.filter(F.length(strip_whitespace(F.col(line))) > 0)


def line_fields(lines: DataFrame, line: str = "line", keep: Sequence[str] = ("line_id", "category")) -> DataFrame:
    """Non-blank lines with their typed review members, parsed once.

    ``text`` (string member or null), ``rating`` and ``overall`` (numbers or numeric strings),
    and whether the line has a ``rating`` or ``overall`` key at all (even with a null value).
    """
    v = parse_line(F.col(line))
    return non_blank(lines, line).select(
        *keep, string_member(v, "text").alias("text"),
        number_member(v, "rating").alias("rating"), number_member(v, "overall").alias("overall"),
        has_member(v, "rating").alias("has_rating_key"), has_member(v, "overall").alias("has_overall_key"))


def category_fields(fields: DataFrame, category: str = "category") -> DataFrame:
    """Per category: line count and whether any line has a ``rating`` or an ``overall`` key."""
    return fields.groupBy(category).agg(
        F.count(F.lit(1)).alias("lines"),
        F.max(F.col("has_rating_key").cast("int")).cast("boolean").alias("has_rating"),
        F.max(F.col("has_overall_key").cast("int")).cast("boolean").alias("has_overall"))


def sources_from_fields(fields: DataFrame, category: str = "category") -> DataFrame:
    """Stack categories by field name: a field the category lacks is null; duplicates stay."""
    per_cat = small_side(category_fields(fields, category))
    return (fields.join(per_cat, category)
            .select("line_id", category, "text",
                    F.when(F.col("has_rating"), F.col("rating")).alias("rating"),
                    F.when(F.col("has_overall"), F.col("overall")).alias("overall")))


def stars_from_fields(fields: DataFrame, category: str = "category") -> DataFrame:
    """Parsed reviews with the category's ``rating`` and ``overall``, and ``stars`` from the field that it rates by.

    Categories with neither field give no rows; a field that the category lacks is null.
    """
    per_cat = small_side(category_fields(fields, category))
    stars = F.when(F.col("has_rating"), F.col("rating")).otherwise(F.col("overall"))
    return (fields.join(per_cat, category)
            .filter(F.col("has_rating") | F.col("has_overall"))
            .select("line_id", category, "text", "rating", "overall", stars.alias("stars")))


def union_review_sources(lines: DataFrame, category: str = "category") -> DataFrame:
    """All non-blank lines with ``text``, ``rating`` and ``overall`` read by each category's fields."""
    return sources_from_fields(line_fields(lines), category)


def parse_review_lines(lines: DataFrame, category: str = "category") -> DataFrame:
    """Parsed reviews with ``stars`` from the category's rating field.

    ``stars`` comes from ``rating`` when the category has that field, else from ``overall``;
    categories with neither give no rows. Truncated lines keep a row with null text and stars.
    """
    return stars_from_fields(line_fields(lines), category).select("line_id", category, "text", "stars")


def report_from_fields(fields: DataFrame, lines: DataFrame, categories: Sequence[str],
                       category: str = "category") -> DataFrame:
    """Per requested category: loaded, reason ('missing' or 'no rating field') and count of non-blank lines.

    ``lines`` are the raw lines of ``fields``: a category that has only blank ones isn't missing.
    """
    spark = fields.sparkSession
    requested = spark.createDataFrame([(c,) for c in dict.fromkeys(categories)], f"{category} string")
    per_cat = category_fields(fields, category)
    found = lines.select(category).distinct().withColumn("found", F.lit(True))
    usable = F.col("has_rating") | F.col("has_overall")
    loaded = F.coalesce(F.col("lines") > 0, F.lit(False)) & F.coalesce(usable, F.lit(False))
    return (requested.join(per_cat, category, "left").join(found, category, "left")
            .select(category, loaded.alias("loaded"),
                    F.when(F.col("found").isNull(), F.lit("missing"))
                    .when(~loaded, F.lit("no rating field")).alias("reason"),
                    F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines")))


def load_categories_report(lines: DataFrame, categories: Sequence[str], category: str = "category") -> DataFrame:
    """Per requested category: loaded, reason ('missing' or 'no rating field') and line count."""
    return report_from_fields(line_fields(lines), lines, categories, category)


def require_loaded(report: DataFrame) -> list[str]:
    """Names of loaded categories; raises when none loaded. Logs the skipped ones."""
    rows = report.collect()
    skipped = [(r[0], r["reason"]) for r in rows if not r["loaded"]]
    for name, reason in skipped:
        log.warning("skipping category %s: %s", name, reason)
    loaded = [r[0] for r in rows if r["loaded"]]
    if not loaded:
        raise RuntimeError("no review category could be loaded")
    return loaded


def number_lines(text: DataFrame) -> DataFrame:
    """Add ``file_path``, ``file_name`` and the 1-based ``line_no`` to lines as read by ``spark.read.text``.

    Large files are read in pieces by several tasks. Each piece counts its lines first; the lines before
    a piece then shift the numbers inside it. The broadcast counts are one row per piece, a few hundred
    thousand for 100 TB. They aren't cached, as another setting cuts files into other pieces.
    """
    placed = text.select("value", "_metadata.file_path", "_metadata.file_name", F.col("_metadata.file_block_start").alias("piece"),
                         F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("at"))  # row in its task
    pieces = placed.groupBy("file_path", "piece").agg(F.min("at").alias("first"), F.count("*").alias("lines"))
    before = Window.partitionBy("file_path").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    shift = (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first") + 1).alias("shift")
    return (placed.join(F.broadcast(pieces.select("file_path", "piece", shift)), ["file_path", "piece"])
            .select("value", "file_path", "file_name", (F.col("at") + F.col("shift")).alias("line_no")))


def read_review_lines(spark: SparkSession, root: str, categories: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Read ``<root>/raw_input/<category>/`` JSONL directories as raw lines.

    Returns the lines (category, file_name, line_no, line, line_id) and the categories whose
    directory is missing. ``line_id`` depends on the file's place below ``raw_input`` and on the
    line's number in it, so equal lines differ and every run gives the same ids. Raises when no
    directory exists.
    """
    frames, missing = [], []
    for c in categories:
        path = os.path.join(root, "raw_input", c)
        try:
            df = number_lines(spark.read.text(path))
        except AnalysisException:
            log.warning("skipping category %s: no files at %s", c, path)
            missing.append(c)
            continue
        # Ids of a file's lines follow each other, from a start that its path gives.
        place = F.concat(F.lit(f"{c}/"), F.substring_index("file_path", f"/raw_input/{c}/", -1))
        frames.append(df.select(F.lit(c).alias("category"), "file_name", "line_no", F.col("value").alias("line"),
                                (F.shiftright(F.xxhash64(place), 1) + F.col("line_no")).alias("line_id")))
    if not frames:
        raise RuntimeError("no review category could be loaded")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out, missing


def load_categories(spark: SparkSession, root: str, categories: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Read and parse the JSONL folders of several categories.

    Returns (reviews, skipped): reviews has line_id, category, text, rating and overall, each
    category read with its own fields; skipped lists categories that are missing or have no
    rating field. Fails when none can be used.
    """
    lines, missing = read_review_lines(spark, root, categories)
    report = load_categories_report(lines, [c for c in categories if c not in missing])
    usable = require_loaded(report)
    skipped = [*missing, *[c for c in categories if c not in missing and c not in usable]]
    reviews = union_review_sources(lines.filter(F.col("category").isin(usable)))
    return reviews, skipped
