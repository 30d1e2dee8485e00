"""Laws of jobs whose outputs depend on models or on arrival order."""

import os
import tempfile
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopgrain.models.standins import hashing_encoder, word_tokenizer
from shopgrain.operators import inference
from shopgrain.plans import merges
from shopgrain.plans import reviews as PV
from shopgrain.streaming import reviews as SR


def test_approx_quantiles_within_rank_bound(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    cleaned = PV.cleaned(spark, root).select("category", F.length("text").alias("n"))
    lengths = {}
    for r in cleaned.collect():
        lengths.setdefault(r.category, []).append(r.n)
    for r in PV.run_approx_length_quantiles(spark, root).collect():
        values = np.sort(np.array(lengths[r.category]))
        n = len(values)
        for p, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert v in set(values.tolist())
            lo = np.searchsorted(values, v, side="left")
            hi = np.searchsorted(values, v, side="right")
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_embeddings_equal_for_equal_texts(spark):
    # Made-up texts for the test, with a repeat and an empty one.
    df = spark.createDataFrame([(1, "Late delivery again"), (2, "late DELIVERY again"), (3, "Late delivery again"),
                                (4, "")], "id long, text string")
    rows = {r.id: r.embedding for r in inference.embed_text(df, "text", hashing_encoder(16)).collect()}
    assert all(len(v) == 16 and np.isfinite(v).all() for v in rows.values())
    assert rows[1] == rows[3]
    again = {r.id: r.embedding for r in inference.embed_text(df, "text", hashing_encoder(16)).collect()}
    assert again == rows


def test_tokens_are_a_prefix_and_flag_truncation(spark):
    df = spark.createDataFrame([(1, "a b c d e f"), (2, "a b"), (3, "")], "line_id long, text string")
    full = {r.line_id: r.tokens for r in inference.tokenize_examples(df, word_tokenizer(), max_tokens=100).collect()}
    cut = {r.line_id: r for r in inference.tokenize_examples(df, word_tokenizer(), max_tokens=3).collect()}
    assert cut[1].tokens == full[1][:3] and cut[1].truncated and cut[1].n_tokens == 3
    assert cut[2].tokens == full[2] and not cut[2].truncated
    assert cut[3].tokens == [] and cut[3].n_tokens == 0


def test_index_upsert_keeps_unchanged_embeddings(spark):
    t0 = datetime(2024, 1, 1)
    # Made-up knowledge documents: 'a' unchanged, 'b' gets a new version, 'c' loses its text.
    v1 = [(1, "a.md", t0, "alpha " * 80), (2, "b.md", t0, "beta " * 70), (3, "c.md", t0, "gamma")]
    v2 = v1 + [(4, "b.md", t0 + timedelta(days=1), "beta two " * 50), (5, "c.md", t0 + timedelta(days=1), None)]
    schema = "doc_id long, file_name string, updated_at timestamp, text string"
    root = tempfile.mkdtemp(prefix="shopgrain-index-")
    merges.upsert_knowledge_index(spark, spark.createDataFrame(v1, schema), root, hashing_encoder(8))
    first = {(r.source, r.chunk_no): r.embedding for r in merges.read_knowledge_index(spark, root).collect()}
    version = merges.upsert_knowledge_index(spark, spark.createDataFrame(v2, schema), root, hashing_encoder(12))
    final = merges.read_knowledge_index(spark, root).collect()
    assert {r.source for r in final} == {"a.md", "b.md"}
    for r in final:
        if r.source == "a.md":
            assert r.embedding == first[(r.source, r.chunk_no)]
        else:
            assert r.doc_id == 4 and len(r.embedding) == 12
    assert merges.upsert_knowledge_index(spark, spark.createDataFrame(v2, schema), root, hashing_encoder(12)) == version


def test_review_merge_is_idempotent(spark):
    # Made-up reviews for the test: a copy, a null text and a later load repeating rows.
    schema = "review_id long, category string, text string, rating double, overall double"
    load1 = spark.createDataFrame([(1, "Books", " Great Price ", 5.0, None), (1, "Books", " Great Price ", 5.0, None),
                                   (2, "Books", None, 1.0, None)], schema)
    load2 = spark.createDataFrame([(1, "Books", " Great Price ", 5.0, None), (3, "Toys", "late delivery", None, 2.0)],
                                  schema)
    table = os.path.join(tempfile.mkdtemp(prefix="shopgrain-labels-"), "t")
    assert merges.merge_labelled_reviews(spark, load1, table) == 1
    assert merges.merge_labelled_reviews(spark, load2, table) == 1
    assert merges.merge_labelled_reviews(spark, load2, table) == 0
    rows = sorted(tuple(r) for r in merges.read_labelled_reviews(spark, table).collect())
    assert rows == [(1, "Books", "great price", "Pricing", "positive"), (3, "Toys", "late delivery", "Logistics",
                                                                         "negative")]


def test_review_ingest_survives_restarts_and_redelivery(spark):
    schema = ("review_id long, category string, text string, rating double, overall double, "
              "review_ts timestamp, loaded_at timestamp")
    t = datetime(2024, 5, 1)
    # Made-up arrivals: the second batch re-delivers review 2 and brings a very late review.
    batches = [
        [(1, "Books", "A", 4.0, None, t, t), (2, "Books", "price", 2.0, None, t, t)],
        [(2, "Books", "price", 2.0, None, t, t + timedelta(days=1)),
         (3, "Toys", "old one", None, 3.0, t - timedelta(days=400), t + timedelta(days=1))],
        [(4, "Toys", None, 5.0, None, t, t + timedelta(days=2)), (1, "Books", "A", 4.0, None, t, t)],
    ]
    base = tempfile.mkdtemp(prefix="shopgrain-stream-")
    inbox, table, ckpt = (os.path.join(base, x) for x in ("inbox", "table", "ckpt"))
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(inbox)
        stream = spark.readStream.schema(schema).parquet(inbox)
        SR.start_review_ingest(stream, table, ckpt).awaitTermination()
    got = sorted((r.review_id, r.text, r.topic, r.sentiment) for r in spark.read.parquet(table).collect())
    assert got == [(1, "a", "Quality", "positive"), (2, "price", "Pricing", "negative"), (3, "old one", "Quality",
                                                                                         "neutral")]


class FlakyModel:
    """Made-up model for the test: fails on prompts that mention 'Books'."""

    def __call__(self, prompt, **params):
        if "Books" in prompt:
            raise RuntimeError("server unavailable")
        return "fine"


def flaky_model():
    return FlakyModel()


def test_answer_job_laws(spark, sf01):
    from shopgrain.plans import retrieval as PR
    from shopgrain.session import work_folder
    enc = hashing_encoder(32)
    index, _ = PR.knowledge_index_job(spark, PR.docs(spark, sf01), work_folder(spark, "t-index"), enc)
    questions = PR.read_table(spark, sf01, "questions").select("query_id", "query")
    out = PR.batch_answer_job(spark, questions, index, enc, flaky_model, work_folder(spark, "t-answers")).collect()
    assert len(out) == PR.cleaned_questions(spark, sf01).count()
    by_text = {}
    for r in out:
        assert (r.context != "") == r.needs_retrieval
        by_text.setdefault(r.query, set()).add(r.context)
        if "Books" in r.prompt:
            assert r.response is None and r.error.startswith("ERROR: ")
        else:
            assert r.response == "fine" and r.error is None
    assert all(len(c) == 1 for c in by_text.values())


def test_corpus_job_is_reproducible(spark, sf01):
    from shopgrain.plans import corpus_job as PJ
    from shopgrain.session import work_folder
    from shopgrain.sources import corpus as C
    lines, templates = PJ.read_table(spark, sf01, "review_lines"), PJ.read_table(spark, sf01, "prompt_templates")
    outs = [work_folder(spark, "t-corpus") for _ in range(2)]
    runs = [PJ.review_corpus_job(spark, lines.repartition(3 + i), templates, out) for i, out in enumerate(outs)]
    a, b = (sorted(tuple(r) for r in df.collect()) for df in runs)
    assert a == b
    back = sorted((r.split, r.text) for r in C.read_corpus_splits(spark, outs[0]).collect())
    assert back == sorted((r[2], r[3]) for r in a)
    prof = spark.read.parquet(os.path.join(outs[0], "profile"))
    total = prof.filter("split = 'all' AND measure = 'rows'").collect()[0]["value"]
    assert total == len(a)


def test_question_stream_equals_batch(spark, sf01):
    from shopgrain.functions import layouts as L
    from shopgrain.plans import retrieval as PR
    from shopgrain.streaming import questions as SQ
    qv, iv, docs = PR.question_vectors(spark, sf01), PR.current_index_vectors(spark, sf01), PR.stored_docs(spark, sf01)
    questions = PR.read_table(spark, sf01, "questions")
    ids = sorted(r.query_id for r in questions.select("query_id").distinct().collect())
    first, second = ids[: len(ids) // 2], ids[len(ids) // 2:]
    base = tempfile.mkdtemp(prefix="shopgrain-qstream-")
    inbox, out, ckpt = (os.path.join(base, x) for x in ("inbox", "prompts", "ckpt"))
    arrivals = [questions.filter(F.col("query_id").isin(first)),
                # The second arrival re-delivers some questions of the first.
                questions.filter(F.col("query_id").isin(second + first[:5]))]
    for df in arrivals:
        df.coalesce(1).write.mode("append").parquet(inbox)
        stream = spark.readStream.schema(questions.schema).parquet(inbox)
        SQ.start_question_prompts(stream, qv, iv, docs, out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in SQ.read_question_prompts(spark, out).collect())
    batch = PR.gated_retrieval(PR.cleaned_questions(spark, sf01).select("query_id", "query"), qv, iv, docs)
    want = sorted(tuple(r) for r in batch.withColumn("prompt", L.build_chat_prompt(F.col("query"), F.col("context")))
                  .select(*SQ.PROMPT_COLUMNS).collect())
    assert got == want


def test_training_summary_stream_equals_batch_across_a_restart(spark, sf01, tmp_path):
    from shopgrain.plans.evaluation_sql import LOSS_SUMMARY_SQL
    from shopgrain.sources.tables import read_table
    from shopgrain.streaming import training

    from .compare import assert_same, duck

    log = read_table(spark, sf01, "train_log")
    source, out = str(tmp_path / "log"), str(tmp_path / "summary")
    for part in (0, 1):
        log.where(F.pmod(F.xxhash64("run_id", "step", "logged_at"), F.lit(2)) == part) \
            .write.mode("append").parquet(source)
        stream = spark.readStream.schema(log.schema).parquet(source)
        training.start_training_summary(stream, out, str(tmp_path / "state")).awaitTermination()
    assert_same(training.current_summaries(spark, out), duck(sf01), LOSS_SUMMARY_SQL)


class FailsOnce:
    """Made-up model: notes every call in a file and fails on its first call for the prompt 'b'."""

    def __init__(self, log):
        self.log = log

    def __call__(self, prompt, **params):
        seen = open(self.log).read() if os.path.exists(self.log) else ""
        with open(self.log, "a") as f:
            f.write(f"{prompt}|")
        if "\nb\n" in prompt and "\nb\n" not in seen:
            raise RuntimeError("made-up failure")
        return prompt + "new"


def test_resumed_run_asks_only_what_is_open(spark, tmp_path):
    from shopgrain.plans.evaluation import resume_generation_job
    calls = [(1, "m", "a", "x ### Response: old", None, 1), (2, "m", "a", "x ### Response: later", None, 2),
             (3, "m", "b", None, "failed", 3), (4, "m", "c", "", None, 4), (5, "other", "b", "y", None, 5)]
    gens = spark.createDataFrame(calls, "gen_id long, model string, prompt string, output string, error string, created_at long")
    log = str(tmp_path / "calls")

    def run():
        rows = resume_generation_job(gens, gens, {"m": lambda: FailsOnce(log)}, str(tmp_path / "store")).collect()
        return {r.prompt: (r.asked, r.response) for r in rows}
    assert run() == {"a": (False, "later"), "b": (True, None), "c": (False, "")}
    for _ in range(2):  # the failed call is tried again, and then nothing is open
        assert run() == {"a": (False, "later"), "b": (True, "new"), "c": (False, "")}
    assert open(log).read().count("|") == 2
