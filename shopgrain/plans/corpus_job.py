"""The corpus job: raw review lines to capped, labelled, split and rendered JSONL examples."""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as T
from ..models.standins import space_tokenizer
from ..operators import prepare, profile, sampling
from ..session import work_folder
from ..sources import reviews as RV
from ..sources.corpus import write_corpus
from ..sources.tables import read_table
from .corpus import training_set_job

log = logging.getLogger(__name__)

# Shop categories of the review corpus.
CATEGORIES = (
    "Electronics", "Books", "Home_and_Kitchen", "Clothing_Shoes_and_Jewelry", "Toys_and_Games",
    "Sports_and_Outdoors", "Beauty_and_Personal_Care", "Grocery_and_Gourmet_Food", "Pet_Supplies",
    "Home_Improvement",
)
CAP = 50000
SEED = 42


def label_and_render(parsed: DataFrame, templates, key: str, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Clean, label, split and render parsed reviews (``key``, category, text, rating, overall, stars).

    Returns (labelled rows, examples with ``key``, category, split, task_type, text).
    """
    cleaned = prepare.clean_reviews(parsed)
    labelled = (cleaned.withColumn("topic", T.detect_topic("text"))
                .withColumn("sentiment", T.rating_sentiment(F.col("stars"))))
    labelled = sampling.assign_splits(labelled, key, seed=seed)
    inputs = prepare.generation_inputs(labelled, key, keep=("split",))
    examples = prepare.generate_examples(inputs, templates, key=key, seed=seed, keep=("category", "split"))
    return labelled, examples


def review_corpus_job(spark, lines: DataFrame, templates_df: DataFrame, out: str,
                      categories: Sequence[str] = CATEGORIES, cap: int = CAP, seed: int = SEED) -> DataFrame:
    """Run the whole corpus job over raw review lines and write its outputs under ``out``.

    Writes ``train.jsonl``, ``val.jsonl`` and ``test.jsonl`` (one ``{"text": ...}`` per line),
    ``profile`` (the split profile, including 'all'), ``load_report`` and ``examples``
    (line_id, category, split, text). Lines are parsed once into ``_parsed``, which every later
    step reads, so JSON parsing is not repeated and recovery restarts from that table.
    Skipped categories are logged; the job fails when no category loads. Returns the examples.
    """
    parsed_path = os.path.join(out, "_parsed")
    RV.line_fields(lines.filter(F.col("category").isin(list(categories)))) \
        .write.mode("overwrite").parquet(parsed_path)
    fields = spark.read.parquet(parsed_path)
    report_path = os.path.join(out, "load_report")
    RV.report_from_fields(fields, lines, categories).write.mode("overwrite").parquet(report_path)
    report = spark.read.parquet(report_path)
    loaded = RV.require_loaded(report)
    parsed = RV.stars_from_fields(fields.filter(F.col("category").isin(loaded)))
    # Line counts bound parsed rows: categories at or below the cap keep everything.
    over = [r["category"] for r in report.filter(F.col("loaded") & (F.col("lines") > cap)).collect()]
    capped = prepare.cap_per_category(parsed, n=cap, order_by="line_id") if over else parsed
    templates = prepare.load_templates(templates_df)
    labelled, examples = label_and_render(capped, templates, "line_id", seed)
    examples_path = os.path.join(out, "examples")
    labelled = labelled.persist(StorageLevel.DISK_ONLY)
    try:
        profile.eda_report(labelled).write.mode("overwrite").parquet(os.path.join(out, "profile"))
        examples.select("line_id", "category", "split", "text").write.mode("overwrite").parquet(examples_path)
    finally:
        labelled.unpersist()
    result = spark.read.parquet(examples_path)
    write_corpus(result, out)
    return result


def run_review_corpus_job(spark, root):
    """The whole corpus job over raw review lines, written into a fresh work folder."""
    return review_corpus_job(spark, read_table(spark, root, "review_lines"),
                             read_table(spark, root, "prompt_templates"), work_folder(spark, "review-corpus"))


def build_corpus(reviews: DataFrame, templates_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Table form of the corpus job, without a cap: one rendered example per labelled review.

    Output: review_id, category, split, task_type, text. Copies of a review_id share all values.
    """
    templates = prepare.load_templates(templates_df)
    cleaned = prepare.clean_reviews(reviews.select("review_id", "category", "text", "rating", "overall"))
    labelled = sampling.assign_splits(prepare.label_reviews(cleaned), "review_id", seed=seed)
    inputs = prepare.generation_inputs(labelled, keep=("split",))
    rendered = prepare.generate_examples(inputs, templates, seed=seed, keep=("category", "split"))
    return rendered.select("review_id", "category", "split", "task_type", "text")


def run_build_corpus(spark, root):
    """Table form of the corpus job: split and rendered example per labelled review."""
    return build_corpus(read_table(spark, root, "reviews"), read_table(spark, root, "prompt_templates"))


def run_training_set_job(spark, root, tokenizer_factory=None):
    """From reviews to trainer-ready data: render and write the corpus, read its train files, hold out, tokenise."""
    out = work_folder(spark, "training-set")
    write_corpus(run_build_corpus(spark, root), out)
    return training_set_job(spark, os.path.join(out, "train.jsonl"), out, tokenizer_factory or space_tokenizer()) \
        .select("part", "text", "n_tokens", "truncated")


def run_parse_review_lines(spark, root):
    """Raw review lines parsed with each category's fields and rating resolved."""
    return RV.parse_review_lines(read_table(spark, root, "review_lines"))


def run_union_review_sources(spark, root):
    """Raw review lines of all categories stacked by field name."""
    return RV.union_review_sources(read_table(spark, root, "review_lines"))


# Default instruction templates (task type, instruction) used when no template table is given.
DEFAULT_TEMPLATES = (
    ("full_swot", "Sort the points of this [Category] review into a SWOT table.\n\n[Context]"),
    ("swot_threats", "Fill in a risk sheet for the item reviewed here ([Category]).\n\n[Context]"),
    ("swot_strengths", "[Context]\n\nList what works well in this [Category] item and should stay as it is."),
    ("competitor_compare", "[Context]\n\nWhich other [Category] items would this reviewer look at, and why?"),
    ("trend_prediction", "Read the review and name one habit of [Category] buyers to watch.\n\n[Context]"),
)


def default_templates(spark) -> DataFrame:
    rows = [(i + 1, t, text) for i, (t, text) in enumerate(DEFAULT_TEMPLATES)]
    return spark.createDataFrame(rows, "template_id long, task_type string, instruction string")


def main(argv=None) -> None:
    """Command-line corpus job: raw JSONL review folders in, JSONL splits and profile out."""
    import argparse

    from ..session import build_session

    parser = argparse.ArgumentParser(description="Build the instruction corpus from raw review folders.")
    parser.add_argument("--input-root", required=True, help="folder holding raw_input/<category>/ JSONL files")
    parser.add_argument("--output-path", required=True, help="folder for the split folders and profile")
    parser.add_argument("--categories", default=",".join(CATEGORIES), help="comma-separated category names")
    parser.add_argument("--max-per-category", type=int, default=10000)
    parser.add_argument("--templates", default=None, help="optional Parquet table of instruction templates")
    parser.add_argument("--seed", type=int, default=SEED)
    args = parser.parse_args(argv)
    spark = build_session("shopgrain-corpus")
    categories = [c.strip() for c in args.categories.split(",") if c.strip()]
    lines, missing = RV.read_review_lines(spark, args.input_root, categories)
    for name in missing:
        log.warning("skipping category %s: no files", name)
    templates = spark.read.parquet(args.templates) if args.templates else default_templates(spark)
    present = [c for c in categories if c not in missing]
    review_corpus_job(spark, lines, templates, args.output_path, present, args.max_per_category, args.seed)


if __name__ == "__main__":
    main()
