"""Retrieval jobs over ``knowledge_docs``, ``text_vectors`` and ``questions``."""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import layouts as L
from ..functions import text as T
from ..models.standins import echo_generator, hashing_encoder
from ..operators import inference, profile, retrieval
from ..operators.joins import keep, released, small_side
from ..session import reliable_checkpoint, work_folder
from ..sources.knowledge import current_documents, read_knowledge_files
from ..sources.tables import read_table

log = logging.getLogger(__name__)
K = 3
HIT_COLUMNS = ("query_vec_id", "query_id", "rank", "vec_id", "doc_id", "chunk_no", "distance")


# --- inputs ------------------------------------------------------------------------------------

def docs(spark, root) -> DataFrame:
    return read_table(spark, root, "knowledge_docs")


def stored_vectors(spark, root) -> DataFrame:
    """Stored vectors with an embedding, once per vec_id (copies are identical)."""
    return (read_table(spark, root, "text_vectors").filter(F.col("embedding").isNotNull())
            .dropDuplicates(["vec_id"]))


def question_vectors(spark, root) -> DataFrame:
    return (stored_vectors(spark, root).filter(F.col("kind") == "question")
            .select(F.col("vec_id").alias("query_vec_id"), F.col("ref_id").alias("query_id"), "embedding"))


def chunk_vectors(spark, root) -> DataFrame:
    return (stored_vectors(spark, root).filter(F.col("kind") == "chunk")
            .select("vec_id", F.col("ref_id").alias("doc_id"), "chunk_no", "embedding"))


def stored_chunks(spark, root) -> DataFrame:
    """Chunks of every stored document version, as the stored vectors were cut."""
    d = docs(spark, root).select("doc_id", F.col("file_name").alias("source"), "text")
    return retrieval.chunk_documents(d)


def current_index_vectors(spark, root) -> DataFrame:
    """Chunk vectors of the current version of each file (the stored retrieval index)."""
    current, _ = current_documents(docs(spark, root))
    return chunk_vectors(spark, root).join(current.select("doc_id", "source"), "doc_id")


def clean_queries(questions: DataFrame, key: str = "query_id", column: str = "query") -> DataFrame:
    """One row per question id with surrounding Unicode whitespace stripped; blank ones dropped."""
    return (questions.dropDuplicates([key]).withColumn(column, T.strip_whitespace(column))
            .filter(F.col(column).isNotNull() & (F.length(column) > 0)))


def cleaned_questions(spark, root) -> DataFrame:
    """Cleaned questions of the ``questions`` table: query_id, session_id, asked_at, query."""
    q = read_table(spark, root, "questions")
    return clean_queries(q).select("query_id", "session_id", "asked_at", "query")


# --- row-level rules ---------------------------------------------------------------------------

def run_clean_questions(spark, root):
    """Questions stripped of surrounding whitespace, blank ones dropped, one per id."""
    return cleaned_questions(spark, root)


def run_needs_retrieval(spark, root):
    """Whether each cleaned question calls for retrieval."""
    return cleaned_questions(spark, root).select("query_id", T.needs_retrieval("query").alias("needs_retrieval"))


def run_read_knowledge_docs(spark, root):
    """Latest version of each knowledge file with line ends normalised."""
    current, skipped = current_documents(docs(spark, root))
    report_skipped(skipped)
    return current


def run_chunk_documents(spark, root):
    """300-character chunks of every stored document version."""
    return stored_chunks(spark, root).select("doc_id", "source", "chunk_no", "chunk")


def run_index_stats(spark, root):
    """Chunks per source file and vector width of the stored index, plus a total."""
    return profile.index_stats(current_index_vectors(spark, root))


# --- search ------------------------------------------------------------------------------------

def hits(spark, root, approximate: bool = False) -> DataFrame:
    join = retrieval.approx_knn_join if approximate else retrieval.knn_join
    return join(question_vectors(spark, root), chunk_vectors(spark, root), K,
                q_extra=("query_id",), c_extra=("doc_id", "chunk_no"))


def run_knn_join(spark, root):
    """Exact three nearest stored chunk vectors per stored question vector."""
    return hits(spark, root).select(*HIT_COLUMNS)


def run_approx_knn_join(spark, root):
    """Approximate three nearest chunk vectors per question vector, exact distances."""
    return hits(spark, root, approximate=True).select(*HIT_COLUMNS)


def stored_docs(spark, root) -> DataFrame:
    """Every stored document version as (doc_id, source, text)."""
    return docs(spark, root).select("doc_id", F.col("file_name").alias("source"), "text")


def passages(spark, root) -> DataFrame:
    return retrieval.slice_passages(hits(spark, root), stored_docs(spark, root))


PASSAGE_COLUMNS = ("query_vec_id", "rank", "source", "doc_id", "chunk_no", "chunk")


def run_attach_passages(spark, root):
    """Search hits resolved to passage text and source file."""
    return passages(spark, root).select(*PASSAGE_COLUMNS)


def run_dedupe_hits(spark, root):
    """Hits with repeated passage text removed per query, ranks kept."""
    return retrieval.dedupe_hits(passages(spark, root)).select(*PASSAGE_COLUMNS)


def run_assemble_context(spark, root):
    """One labelled context string per question vector."""
    deduped = retrieval.dedupe_hits(passages(spark, root))
    queries = question_vectors(spark, root).select("query_vec_id", "query_id")
    return retrieval.assemble_context(deduped, queries).select("query_vec_id", "query_id", "context")


def gated_retrieval(questions: DataFrame, query_vectors: DataFrame,
                    index_vectors: DataFrame | retrieval.SearchCorpus,
                    documents: DataFrame, k: int = K) -> DataFrame:
    """Context for questions whose keywords call for retrieval and that have a vector.

    ``questions``: query_id, query. ``query_vectors``: query_vec_id, query_id, embedding
    (the smallest query_vec_id per question is used). ``index_vectors``: vec_id, doc_id,
    chunk_no, embedding. ``documents``: stored documents (doc_id, source, text), sliced for the
    hits only. Only gated questions are searched; every other question keeps an empty context.
    """
    gated = questions.withColumn("needs_retrieval", T.needs_retrieval("query"))
    # Measured, so that vectors stay where they are while few questions are asked.
    wanted = small_side(gated.filter("needs_retrieval").select("query_id"))
    first_vec = small_side(query_vectors.join(wanted, "query_id", "left_semi")
                           .groupBy("query_id").agg(F.min("query_vec_id").alias("query_vec_id")))
    q = query_vectors.join(first_vec, ["query_id", "query_vec_id"], "left_semi")
    found = retrieval.knn_join(q, index_vectors, k, q_extra=("query_id",), c_extra=("doc_id", "chunk_no"))
    deduped = retrieval.dedupe_hits(retrieval.slice_passages(found, documents))
    ctx = retrieval.assemble_context(deduped, q.select("query_vec_id", "query_id")).select("query_id", "context")
    return (gated.join(ctx, "query_id", "left")
            .withColumn("context", F.when(F.col("needs_retrieval"), F.coalesce(F.col("context"), F.lit("")))
                        .otherwise(F.lit("")))
            .select("query_id", "query", "needs_retrieval", "context"))


def run_gated_retrieval(spark, root):
    """Context for gated questions with a stored vector; empty otherwise."""
    return gated_retrieval(cleaned_questions(spark, root).select("query_id", "query"),
                           question_vectors(spark, root), current_index_vectors(spark, root),
                           stored_docs(spark, root))


def chat_prompts(spark, root) -> DataFrame:
    g = run_gated_retrieval(spark, root)
    return g.withColumn("prompt", L.build_chat_prompt(F.col("query"), F.col("context")))


def run_build_chat_prompt(spark, root):
    """Chat prompt per question with its gated context."""
    return chat_prompts(spark, root)


def run_build_request(spark, root):
    """JSON request body per chat prompt."""
    return chat_prompts(spark, root).select("query_id", L.build_request(F.col("prompt")).alias("request"))


def run_batch_generate(spark, root, generator_factory=None):
    """Model answer per chat prompt (stand-in generator unless one is given)."""
    prompts = chat_prompts(spark, root)
    answers = inference.batch_generate(prompts, "prompt", generator_factory or echo_generator(),
                                       keep=("query_id",), **L.REQUEST_SETTINGS)
    return reliable_checkpoint(answers).select("query_id", "response", "error")


def report_skipped(skipped: DataFrame, shown: int = 100) -> None:
    """Log the files whose latest version has no text (the first ``shown`` by name)."""
    for row in skipped.orderBy("source").limit(shown).collect():
        log.warning("skipping knowledge file %s: latest version has no text", row["source"])


# --- index build -------------------------------------------------------------------------------

def knowledge_index(current: DataFrame, encoder_factory) -> DataFrame:
    """Index rows (source, doc_id, chunk_no, chunk, embedding) of current documents.

    Documents read from files have no ``doc_id``; theirs is a hash of the file name.
    """
    if "doc_id" not in current.columns:
        current = current.withColumn("doc_id", F.xxhash64("source"))
    chunks = retrieval.chunk_documents(current, keep=("source", "doc_id"))
    return inference.embed_distinct(chunks, "chunk", encoder_factory).select(
        "source", "doc_id", "chunk_no", "chunk", "embedding")


def knowledge_index_job(spark, documents: DataFrame, out: str, encoder_factory) -> tuple[DataFrame, DataFrame]:
    """Build and save the retrieval index under ``out``; returns (index, skipped files)."""
    with released():
        current, skipped = current_documents(documents)
        report_skipped(skipped)
        knowledge_index(current, encoder_factory).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out), skipped


def run_knowledge_index_job(spark, root, encoder_factory=None):
    """Build and save the retrieval index of current documents (stand-in encoder)."""
    index, _ = knowledge_index_job(spark, docs(spark, root), work_folder(spark, "knowledge-index"),
                                   encoder_factory or hashing_encoder())
    return index


def run_embed_text(spark, root, encoder_factory=None):
    """Embeddings of all chunks and cleaned questions from one encoder."""
    enc = encoder_factory or hashing_encoder()
    chunks = stored_chunks(spark, root).select(F.lit("chunk").alias("kind"), F.col("doc_id").alias("ref_id"),
                                               "chunk_no", F.col("chunk").alias("text"))
    qs = cleaned_questions(spark, root).select(F.lit("question").alias("kind"), F.col("query_id").alias("ref_id"),
                                               F.lit(None).cast("int").alias("chunk_no"), F.col("query").alias("text"))
    return inference.embed_distinct(chunks.unionByName(qs), "text", enc).select("kind", "ref_id", "chunk_no",
                                                                                "embedding")


def batch_answer_job(spark, questions: DataFrame, index: DataFrame, encoder_factory, generator_factory,
                     out: str, k: int = K, answer_store: str | None = None) -> DataFrame:
    """Answer questions: clean, gate, embed gated texts, retrieve, prompt, generate once.

    ``questions``: query_id, query (raw). ``index``: source, doc_id, chunk_no, chunk, embedding
    (from :func:`knowledge_index_job`). Each answer names the ``sources`` its context was taken
    from. Answers are written under ``out`` before they are read again, so a retried task cannot
    call the model twice for the same final row. With a folder as ``answer_store`` answers are also
    kept there round by round, and a job that was stopped asks the model only what is still open.
    """
    with released():
        gated = clean_queries(questions).select("query_id", "query", T.needs_retrieval("query").alias("needs_retrieval"))
        asked = gated.filter("needs_retrieval").withColumn("_tk", F.md5("query"))
        # Retrieval depends on the text only: search once per distinct gated text (md5 key).
        texts = asked.select(F.col("_tk").alias("query_vec_id"), "query").dropDuplicates(["query_vec_id"])
        q_vecs = keep(inference.embed_text(texts, "query", encoder_factory).select("query_vec_id", "embedding"))
        idx = index.withColumn("vec_id", F.xxhash64("source", "chunk_no"))
        found = retrieval.knn_join(q_vecs, idx, k, c_extra=("doc_id", "chunk_no"))
        deduped = retrieval.dedupe_hits(retrieval.attach_passages(found, idx))
        ctx = retrieval.assemble_context(deduped, q_vecs.select("query_vec_id")) \
            .select(F.col("query_vec_id").alias("_tk"), "context", "sources")
        plain = gated.filter(~F.col("needs_retrieval")).select(
            "*", F.lit("").alias("context"), F.array().cast("array<string>").alias("sources"))
        prompts = (asked.join(small_side(ctx, 100_000), "_tk").drop("_tk").unionByName(plain)
                   .withColumn("prompt", L.build_chat_prompt(F.col("query"), F.col("context"))))
        columns = ("query_id", "query", "needs_retrieval", "context", "sources", "prompt")
        if answer_store:
            answers = inference.generate_stored(prompts.select(*columns), "prompt", generator_factory, answer_store,
                                                **L.REQUEST_SETTINGS)
        else:
            answers = inference.batch_generate(prompts, "prompt", generator_factory, keep=columns, **L.REQUEST_SETTINGS)
        answers.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def files_to_answers_job(spark, paths: Sequence[str], questions: DataFrame, encoder_factory, generator_factory,
                         out: str) -> DataFrame:
    """From Markdown files and questions to answers that name the files they could draw on.

    Missing files are reported and skipped. Writes the index to ``<out>/index`` and the answers
    to ``<out>/answers``.
    """
    index_path = os.path.join(out, "index")
    with released():
        knowledge_index(read_knowledge_files(spark, paths), encoder_factory).write.mode("overwrite").parquet(index_path)
    return batch_answer_job(spark, questions, spark.read.parquet(index_path), encoder_factory, generator_factory,
                            os.path.join(out, "answers"))


def run_batch_answer_job(spark, root, encoder_factory=None, generator_factory=None):
    """Answer every question end to end: clean, gate, retrieve, prompt, generate."""
    enc = encoder_factory or hashing_encoder()
    index, _ = knowledge_index_job(spark, docs(spark, root), work_folder(spark, "knowledge-index"), enc)
    questions = read_table(spark, root, "questions").select("query_id", "query")
    return batch_answer_job(spark, questions, index, enc, generator_factory or echo_generator(),
                            work_folder(spark, "answers")).drop("sources")
