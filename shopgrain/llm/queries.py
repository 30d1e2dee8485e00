"""The operators of this package applied to the whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_folder
from ..sources.tables import read_table
from .context_tree import score_texts
from .decontaminate import find_benchmark_passages
from .mixing import mix_sources
from .personal_data import find_personal_data
from .quality_crf import score_quality, train_quality
from .repeated_spans import remove_repeats
from .sharding import shard_documents
from .similarity_join import near_duplicates
from .source_divergence import source_divergence
from .token_files import read_token_files, write_token_files


def id_fold(folds: int, id_col: str = "doc_id") -> Column:
    """A fixed fold from 0 to ``folds`` - 1 for each document id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read_table(spark, root, "documents"))


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; one fold in seven is kept out of training."""
    return score_texts(read_table(spark, root, "documents"), id_fold(7) == 2)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from labels outside one fold in five."""
    docs, held_out = read_table(spark, root, "documents"), F.coalesce(id_fold(5) == 0, F.lit(False))
    model = train_quality(docs, read_table(spark, root, "labels").where(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of the benchmark, and where."""
    return find_benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    return (shard_documents(read_table(spark, root, "documents"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often a mix of one and a half times all words takes each document."""
    return mix_sources(read_table(spark, root, "documents"))


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Documents that repeat passages of others, without those passages."""
    return remove_repeats(read_table(spark, root, "documents"))


def divergence_of_sources(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return source_divergence(read_table(spark, root, "documents"))


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents to files and read them back: place, length and checksum of each.

    The tokenizer is the byte-level one in the folder that ``TOKENIZER_DIR`` names.
    """
    folder = work_folder(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
