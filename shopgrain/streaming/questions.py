"""Streaming question-to-prompt job: cleaned, gated, retrieved and laid out once per question."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import layouts as L
from ..functions import text as T
from ..operators.joins import released
from ..operators.retrieval import prepare_corpus
from ..plans.retrieval import gated_retrieval
from ..session import reliable_checkpoint

PROMPT_COLUMNS = ("query_id", "query", "needs_retrieval", "context", "prompt")


def start_question_prompts(stream: DataFrame, query_vectors: DataFrame, index_vectors: DataFrame,
                           documents: DataFrame, out: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Turn arriving questions into chat prompts under ``out/batch=<id>``.

    Questions are deduplicated by query_id in checkpointed state; each micro-batch is cleaned,
    gated and retrieved against the static index and written to its own folder, so a replayed
    batch overwrites its own output instead of adding rows. The index and the question vectors are
    stored once for the whole stream, so a batch only reads them; what it caches is released when it ends.
    """
    index = prepare_corpus(index_vectors, c_extra=("doc_id", "chunk_no"))
    query_vectors = reliable_checkpoint(query_vectors)
    cleaned = (stream.withColumn("query", T.strip_whitespace("query"))
               .filter(F.col("query").isNotNull() & (F.length("query") > 0))
               .dropDuplicates(["query_id"]).select("query_id", "query"))

    def write(batch: DataFrame, batch_id: int) -> None:
        # The search runs several actions; stage the batch's new questions once and work
        # from that plain table, so the stateful stream plan is evaluated a single time.
        staged = os.path.join(os.path.dirname(out.rstrip("/")), "_arrived", f"batch={batch_id}")
        batch.write.mode("overwrite").parquet(staged)
        rows = batch.sparkSession.read.parquet(staged)
        with released():
            ctx = gated_retrieval(rows, query_vectors, index, documents)
            prompts = ctx.withColumn("prompt", L.build_chat_prompt(F.col("query"), F.col("context")))
            prompts.select(*PROMPT_COLUMNS).write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id}"))

    writer = cleaned.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_question_prompts(spark, out: str) -> DataFrame:
    return spark.read.parquet(out).select(*PROMPT_COLUMNS)
