"""Corpus jobs over the ``example_lines`` table: validation, features, profiles, subsets."""

from __future__ import annotations

import logging
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as T
from ..models.standins import space_tokenizer, word_tokenizer
from ..operators import inference, profile, sampling
from ..session import ship_package, work_folder
from ..sources import corpus as C
from ..sources.tables import read_table

log = logging.getLogger(__name__)
SEED = 42
SUBSET_ROWS = 70000
TEST_SIZE = 0.1
FILE_ORDER = ("part_file", "line_no", "line_id")


def lines(spark, root) -> DataFrame:
    return read_table(spark, root, "example_lines")


def valid_examples(spark, root) -> DataFrame:
    valid, _ = C.read_example_lines(lines(spark, root))
    return valid


def train_examples(spark, root) -> DataFrame:
    return valid_examples(spark, root).filter(F.col("split") == "train")


def features(spark, root) -> DataFrame:
    return profile.example_features(valid_examples(spark, root))


def run_read_example_lines(spark, root):
    """Valid examples of a written corpus; invalid lines go to a quarantine table in the work folder."""
    valid, quarantine = C.read_example_lines(lines(spark, root))
    path = work_folder(spark, "quarantined-lines")
    quarantine.write.parquet(path)
    log.info("invalid lines are listed in %s", path)
    return valid.select("line_id", "split", "part_file", "line_no", "text")


def run_example_features(spark, root):
    """Length, keyword polarity and first category named, per valid example."""
    return features(spark, root).select("line_id", "split", "n_chars", "polarity", "category")


def run_keyword_polarity(spark, root):
    """Keyword hit counts and polarity per valid example."""
    return features(spark, root).select("line_id", "positive_hits", "negative_hits", "polarity")


def run_extract_category(spark, root):
    """First shop category named as a whole word in each valid example."""
    return valid_examples(spark, root).select("line_id", T.extract_category("text").alias("category"))


def run_polarity_distribution(spark, root):
    """Examples per split and keyword polarity."""
    return profile.polarity_distribution(features(spark, root))


def run_corpus_category_counts(spark, root):
    """Examples per split and category named, underscores shown as spaces."""
    return profile.corpus_category_counts(features(spark, root))


def run_corpus_summary(spark, root):
    """Examples and mean length per split."""
    return profile.corpus_summary(features(spark, root))


def run_length_histogram(spark, root):
    """Fifty-bin length histogram per split, empty bins kept."""
    return profile.length_histogram(features(spark, root))


def run_tokenized_length_profile(spark, root, tokenizer_factory=None):
    """Fifty-bin histogram per split of example lengths in tokens, to see how they fit a context length."""
    ship_package(spark)
    tokens = inference.token_count(F.col("text"), tokenizer_factory or space_tokenizer())
    return profile.length_histogram(valid_examples(spark, root).select("split", tokens.alias("n_chars")))


def run_length_boxplot(spark, root):
    """Box-plot statistics of example length per split and polarity."""
    return profile.length_boxplot(features(spark, root))


def corpus_profile_job(spark, lines_df: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Profile a corpus: write the long profile table and the line-status counts under ``out``.

    Lines are parsed and featurised once into ``_features`` (one narrow row per line with its
    status); the status counts and all six profiles read that table. Returns (profile, line
    status counts), both read back from what was written.
    """
    classified = C.classify_lines(lines_df)
    feats = profile.example_features(classified.filter(F.col("_status") == "valid"))
    staged_path = os.path.join(out, "_features")
    invalid = classified.filter(F.col("_status") != "valid").select(
        "line_id", "split", F.lit(None).cast("bigint").alias("n_chars"), F.lit(None).cast("bigint").alias("positive_hits"),
        F.lit(None).cast("bigint").alias("negative_hits"), F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("string").alias("polarity"), F.col("_status").alias("status"))
    feats.withColumn("status", F.lit("valid")).unionByName(invalid).write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    prof = profile.corpus_profile(staged.filter(F.col("status") == "valid"))
    prof_path, status_path = os.path.join(out, "profile"), os.path.join(out, "line_status")
    prof.write.mode("overwrite").parquet(prof_path)
    staged.groupBy("status").count().write.mode("overwrite").parquet(status_path)
    return spark.read.parquet(prof_path), spark.read.parquet(status_path)


def run_corpus_profile_job(spark, root):
    """Profile a written corpus into a fresh work folder; returns the long profile."""
    prof, _ = corpus_profile_job(spark, lines(spark, root), work_folder(spark, "corpus-profile"))
    return prof


def run_take_subset(spark, root, n: int = SUBSET_ROWS):
    """First n train examples in file order; fewer than n is an error."""
    return sampling.take_subset(train_examples(spark, root), n, FILE_ORDER).select("line_id", "text")


def run_holdout_split(spark, root):
    """Exact seeded 10% evaluation holdout of the train examples."""
    return sampling.holdout_split(train_examples(spark, root), "line_id", TEST_SIZE, SEED).select("line_id", "part")


def run_preview_sample(spark, root):
    """One seeded, uniformly drawn train example."""
    return sampling.preview_sample(train_examples(spark, root), "line_id", 1, SEED).select("line_id", "text")


def write_corpus_splits(spark, examples: DataFrame, out: str) -> DataFrame:
    """Write the three split folders and return them read back as (split, text)."""
    C.write_corpus(examples, out)
    return C.read_corpus_splits(spark, out)


def run_write_corpus_splits(spark, root):
    """Write the valid examples as three JSONL split folders and read them back."""
    return write_corpus_splits(spark, valid_examples(spark, root), work_folder(spark, "corpus"))


def finetune_dataset_job(spark, examples: DataFrame, out: str, n: int = SUBSET_ROWS,
                         test_size: float = TEST_SIZE, seed: int = SEED) -> DataFrame:
    """First ``n`` train examples in file order, then an exact holdout, written as two datasets.

    Fails before writing anything when fewer than ``n`` examples exist. Writes
    ``<out>/train`` and ``<out>/eval`` (text only) and returns (line_id, part, text).
    """
    subset = sampling.take_subset(examples, n, FILE_ORDER).select("line_id", "text")
    parted = sampling.holdout_split(subset, "line_id", test_size, seed)
    staged = os.path.join(out, "_parts")
    parted.write.mode("overwrite").parquet(staged)
    result = spark.read.parquet(staged)
    for part in ("train", "eval"):
        result.filter(F.col("part") == part).select("text").write.mode("overwrite").parquet(os.path.join(out, part))
    return result


def run_finetune_dataset_job(spark, root):
    """Subset, hold out and write the fine-tuning datasets into a fresh work folder."""
    return finetune_dataset_job(spark, train_examples(spark, root), work_folder(spark, "finetune"))


def run_tokenize_examples(spark, root, max_tokens: int = 2048):
    """Train examples tokenised and cut to the context length (stand-in tokenizer)."""
    return inference.tokenize_examples(train_examples(spark, root), word_tokenizer(), max_tokens)


def training_set_job(spark, train_folder: str, out: str, tokenizer_factory, max_tokens: int = 2048,
                     test_size: float = TEST_SIZE, seed: int = SEED) -> DataFrame:
    """From a written train folder to tokenised ``<out>/train`` and ``<out>/eval`` datasets.

    Exactly ``ceil(test_size * n)`` examples are held out. Lines carry no ids, so equal texts are
    counted and the copies numbered; that makes the choice independent of files and partitions.
    Returns part, text, tokens, n_tokens and truncated.
    """
    copies = (C.read_corpus(spark, train_folder).groupBy("text").count()
              .select("text", F.explode(F.sequence(F.lit(1).cast("bigint"), "count")).alias("copy"))
              .withColumn("key", F.concat_ws("-", F.md5("text"), "copy")))
    tokens = inference.tokenize_examples(sampling.holdout_split(copies, "key", test_size, seed), tokenizer_factory,
                                         max_tokens, keep=("part", "text"))
    paths = [os.path.join(out, part) for part in ("train", "eval")]
    tokens = tokens.persist(StorageLevel.DISK_ONLY)
    try:
        for path in paths:
            tokens.filter(F.col("part") == os.path.basename(path)).write.mode("overwrite").parquet(path)
    finally:
        tokens.unpersist()
    return spark.read.parquet(*paths)
