"""From raw documents to a sharded training corpus: filter, de-duplicate, decontaminate, mix, shard.

Each stage takes the documents that the one before kept, as a written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopgrain.llm.decontaminate import find_benchmark_passages
from shopgrain.llm.mixing import mixed_documents
from shopgrain.llm.quality_crf import keep_good, train_quality
from shopgrain.llm.sharding import shard_documents
from shopgrain.llm.similarity_join import one_per_group
from shopgrain.llm.storage import stored
from shopgrain.operators.joins import small_side
from shopgrain.sources.tables import read_table


def quality_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the line model takes for junk."""
    return keep_good(docs, train_quality(docs, read_table(spark, sf_dir, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(small_side(found), "doc_id", "left_anti").select(*docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of the words."""
    return mixed_documents(docs)


def shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document a place in one of 16 shards of nearly equal bytes."""
    return shard_documents(docs)


STAGES = [("quality filter", quality_filter), ("near duplicates", near_duplicates),
          ("benchmark decontamination", decontamination), ("source mix", source_mix), ("shards", shards)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder; returns each document's shard and slot."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
