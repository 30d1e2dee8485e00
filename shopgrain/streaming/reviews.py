"""Streaming review ingest (one labelled row per review id) and a running profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import prepare

LABEL_COLUMNS = ("review_id", "category", "text", "topic", "sentiment", "loaded_at")


def labelled_reviews(stream: DataFrame) -> DataFrame:
    """Clean and label a review stream and keep the first arrival of each review id.

    Deduplication state keeps every seen review id (no event-time cut-off, so late rows are
    kept and re-deliveries are dropped however late they come).
    """
    cleaned = prepare.clean_reviews(stream)
    labelled = prepare.label_reviews(cleaned)
    return labelled.dropDuplicates(["review_id"]).select(*LABEL_COLUMNS)


def start_review_ingest(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                        name: str | None = None) -> StreamingQuery:
    """Append labelled reviews to the Parquet table at ``table`` (exactly once via ``checkpoint``)."""
    writer = (labelled_reviews(stream).writeStream.format("parquet").outputMode("append")
              .option("path", table).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def review_profile(stream: DataFrame) -> DataFrame:
    """Running count of distinct review ids per (category, sentiment)."""
    return (labelled_reviews(stream).groupBy("category", "sentiment")
            .agg(F.count(F.lit(1)).alias("reviews")))


def start_review_profile(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the complete profile at ``table``; each micro-batch replaces it with the current counts."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    writer = (review_profile(stream).writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
