"""Search recall, released caches, and the jobs that start from files or grow by appending."""

import json
import os
import tracemalloc

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from shopgrain.models.standins import echo_generator, hashing_encoder, space_tokenizer
from shopgrain.operators import quality, retrieval
from shopgrain.operators.joins import keep, released
from shopgrain.plans import corpus, corpus_job, merges
from shopgrain.plans import retrieval as PR
from shopgrain.sources.tables import read_table
from shopgrain.streaming.questions import read_question_prompts, start_question_prompts


def cached(spark):
    return spark.sparkContext._jsc.getPersistentRDDs().size()


def clustered(spark, n, seed, key):
    """Made-up vectors around 40 common centres."""
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(0).normal(size=(40, 16)) * 4
    rows = centres[rng.integers(0, 40, n)] + rng.normal(size=(n, 16))
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], f"{key} long, embedding array<float>")


def test_approximate_search_reaches_its_recall_in_few_cells(spark):
    corpus_rows, queries = clustered(spark, 2000, 1, "vec_id"), clustered(spark, 300, 2, "query_vec_id")
    centroids = retrieval.pick_centroids(corpus_rows, 45)
    probes = retrieval.probes_for_recall(queries, corpus_rows, centroids)
    assert probes <= 15
    exact = {tuple(r) for r in retrieval.knn_join(queries, corpus_rows).select("query_vec_id", "vec_id").collect()}
    # Small tiles, so that cells and their visitors are cut.
    found = retrieval.approx_knn_join(queries, corpus_rows, n_cells=45, n_probe=probes, tile_rows=40, max_bytes=0)
    got = {tuple(r) for r in found.select("query_vec_id", "vec_id").collect()}
    assert len(got) == 900 and len(got & exact) >= 0.9 * len(exact)


def test_tiled_search_equals_shared_corpus(spark):
    corpus_rows, queries = clustered(spark, 300, 3, "vec_id"), clustered(spark, 50, 4, "query_vec_id")
    tiled = retrieval.prepare_corpus(corpus_rows, max_bytes=0)
    assert tiled.shared is None
    rows = [sorted(tuple(r) for r in retrieval.knn_join(queries, c, tile_rows=70).collect()) for c in (tiled, corpus_rows)]
    assert rows[0] == rows[1]


def test_exact_search_skips_cells_too_far_away(spark):
    corpus_rows, queries = clustered(spark, 900, 5, "vec_id"), clustered(spark, 60, 6, "query_vec_id")
    cells = retrieval.CorpusCells.around(corpus_rows, retrieval.pick_centroids(corpus_rows, 30), "embedding")
    near = retrieval.knn_join(queries, corpus_rows).groupBy("query_vec_id").agg(F.max("distance").alias("reach"))
    visits = cells.visits(queries.join(near, "query_vec_id"), "embedding", 3, "reach").count()
    assert visits < 60 * 30 / 2
    tiled = retrieval.knn_join(queries, retrieval.prepare_corpus(corpus_rows, max_bytes=0), tile_rows=30)
    assert sorted(map(tuple, tiled.collect())) == sorted(map(tuple, retrieval.knn_join(queries, corpus_rows).collect()))


def test_approximate_search_among_many_copies_returns_the_smallest_keys(spark):
    corpus_rows, queries = clustered(spark, 40, 7, "vec_id"), clustered(spark, 1, 8, "query_vec_id")
    copies = spark.range(1000, 1400).crossJoin(queries.select("embedding")).toDF("vec_id", "embedding")
    found = retrieval.approx_knn_join(queries, corpus_rows.unionByName(copies), n_cells=3, n_probe=3, max_bytes=0)
    assert [(r.vec_id, r.distance) for r in found.orderBy("rank").collect()] == [(1000, 0.0), (1001, 0.0), (1002, 0.0)]


def test_large_corpus_is_searched_in_small_blocks(spark):
    ready = retrieval.prepare_corpus(clustered(spark, 500, 9, "vec_id"), max_bytes=0, tile_rows=60)
    sizes = [r[0] for r in ready.blocks.select(F.size("_c_vec_id")).collect()]
    assert sum(sizes) == 500 and max(sizes) <= 60


def test_comparing_blocks_takes_little_memory():
    rng = np.random.default_rng(10)
    Q, C = (rng.normal(size=(4096, 16)).astype(np.float32) for _ in range(2))
    one_cell = np.zeros((1, 16)), np.array([4096.0]), np.zeros(1), np.array([20.0])
    tracemalloc.start()
    try:
        best = retrieval.Nearest(Q, one_cell, 3, None)
        best.compare(Q, C, np.arange(4096), np.zeros(4096, dtype=np.int32), 0)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 40_000_000
    exact = ((Q[:50, None].astype(np.float64) - C[None]) ** 2).sum(2)
    assert np.array_equal(best.place[:50], exact.argsort(axis=1)[:, :3])


def test_distances_to_centroids_take_little_memory():
    rng = np.random.default_rng(11)
    X, centroids = rng.normal(size=(10_000, 256)).astype(np.float32), rng.normal(size=(4, 256))
    tracemalloc.start()
    try:
        apart = retrieval._distances(X, centroids)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 10_000_000
    assert np.allclose(apart, np.stack([np.linalg.norm(X - c, axis=1) for c in centroids], axis=1))


def test_searching_a_shared_corpus_takes_little_memory():
    rng = np.random.default_rng(12)
    Q, C = rng.normal(size=(300, 64)), rng.normal(size=(40_000, 64))
    C[5000:35_000] = Q[0]  # far more equally near vectors than are wanted
    search = retrieval._tile_kernel(3, "query_vec_id", "vec_id", "embedding", (), ())
    queries, rows = pd.DataFrame({"query_vec_id": range(300), "embedding": list(Q)}), pd.DataFrame({"vec_id": range(40_000)})
    tracemalloc.start()
    try:
        found = search(queries, rows, C)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 30_000_000
    got = found["vec_id"].to_numpy().reshape(300, 3)
    assert got[0].tolist() == [5000, 5001, 5002]
    assert all(np.array_equal(got[i], ((C - Q[i]) ** 2).sum(1).argsort(kind="stable")[:3]) for i in range(0, 300, 30))


def test_search_in_an_empty_corpus_finds_nothing(spark):
    corpus_rows, queries = clustered(spark, 5, 3, "vec_id").limit(0), clustered(spark, 5, 4, "query_vec_id")
    assert retrieval.knn_join(queries, corpus_rows).count() == retrieval.approx_knn_join(queries, corpus_rows).count() == 0


def test_blocks_release_what_they_keep(spark):
    before = cached(spark)
    with released():
        keep(spark.range(5)).count()
        with released():
            keep(spark.range(6)).count()
            assert cached(spark) == before + 2
        assert cached(spark) == before + 1
    assert cached(spark) == before


def test_from_markdown_files_to_answers(spark, tmp_path):
    # Made-up knowledge files and questions.
    (tmp_path / "stock.md").write_bytes(b"Books strategy:\r\nkeep prices low in spring")
    (tmp_path / "empty.md").write_bytes(b"")
    paths = [str(tmp_path / name) for name in ("stock.md", "empty.md", "gone.md")]
    gated = "What is our pricing strategy for Books?"
    questions = spark.createDataFrame([(1, gated), (2, "hello there"), (3, " "), (4, gated)], "query_id long, query string")
    before = cached(spark)
    out = PR.files_to_answers_job(spark, paths, questions, hashing_encoder(32), echo_generator(), str(tmp_path / "out"))
    rows = {r.query_id: r for r in out.collect()}
    assert sorted(rows) == [1, 2, 4] and cached(spark) == before
    assert rows[1].needs_retrieval and rows[1].sources == ["stock.md"] and rows[4].context == rows[1].context
    assert rows[1].context == "[Source: stock.md]\nBooks strategy:\nkeep prices low in spring"
    assert rows[2].sources == [] and rows[2].context == "" and all(r.error is None for r in rows.values())


def test_from_reviews_to_trainer_data(spark, sf01, tmp_path):
    examples = corpus_job.run_build_corpus(spark, sf01)
    corpus_job.write_corpus(examples, str(tmp_path))
    runs = [corpus.training_set_job(spark, str(tmp_path / "train.jsonl"), str(tmp_path / f"set{i}"), space_tokenizer(), 20)
            for i in range(2)]
    first, again = (sorted((r.part, r.text, r.n_tokens, r.truncated) for r in df.collect()) for df in runs)
    assert first == again
    assert sorted(r[1] for r in first) == sorted(r.text for r in examples.filter("split = 'train'").collect())
    assert sum(r[0] == "eval" for r in first) == -(-len(first) // 10)
    assert all(r[2] == min(20, len(r[1].split())) and r[3] == (len(r[1].split()) > 20) for r in first if r[1].isascii())


def test_growing_corpus_equals_one_run(spark, sf01, tmp_path):
    reviews, templates = read_table(spark, sf01, "reviews"), read_table(spark, sf01, "prompt_templates")
    out = str(tmp_path / "corpus")
    before = cached(spark)
    early = reviews.filter("loaded_at < '2024-07-01'")
    assert merges.append_corpus(spark, early, templates, out) > 0
    assert merges.append_corpus(spark, reviews, templates, out) > 0
    assert merges.append_corpus(spark, reviews, templates, out) == 0
    assert cached(spark) == before
    got = merges.read_appended_corpus(spark, out)
    want = corpus_job.build_corpus(reviews, templates).dropDuplicates(["review_id"])
    columns = ["review_id", "category", "split", "text"]
    assert sorted(map(tuple, got.select(*columns).collect())) == sorted(map(tuple, want.select(*columns).collect()))
    lines = [json.loads(r.value)["text"] for r in merges.read_appended_lines(spark, out, "val").collect()]
    assert sorted(lines) == sorted(r.text for r in got.filter("split = 'val'").collect())


def test_upsert_writes_only_changed_files(spark, tmp_path):
    # Made-up knowledge documents.
    schema = "doc_id long, file_name string, updated_at timestamp, text string"
    docs = spark.sql("SELECT 1L doc_id, 'a.md' file_name, timestamp'2024-01-01' updated_at, 'alpha' text "
                     "UNION ALL SELECT 2L, 'b.md', timestamp'2024-01-01', 'beta'").to(spark.createDataFrame([], schema).schema)
    newer = docs.unionByName(spark.sql("SELECT 3L doc_id, 'b.md' file_name, timestamp'2024-02-01' updated_at, 'new' text"))
    for version, load in ((1, docs), (2, newer), (2, newer)):
        assert merges.upsert_knowledge_index(spark, load, str(tmp_path), hashing_encoder(8)) == version
    stored = spark.read.parquet(os.path.join(str(tmp_path), "chunks"))
    assert sorted(r.doc_id for r in stored.collect()) == [1, 2, 3]
    assert sorted(r.chunk for r in merges.read_knowledge_index(spark, str(tmp_path)).collect()) == ["alpha", "new"]


def test_distance_profile(spark):
    # Made-up questions of two sessions.
    questions = spark.createDataFrame([(1, "s", "near"), (2, "s", "far"), (3, "t", "far too"), (4, "t", "no vector")],
                                      "query_id long, session_id string, query string")
    nearest = spark.createDataFrame([(1, 0.5), (2, 1.5), (3, 1.0)], "query_id long, distance double")
    got = sorted(tuple(r) for r in quality.distance_profile(questions, nearest).collect())
    assert got == [("s", 2, 1, 1.0, 1.5, "far"), ("t", 1, 0, 1.0, 1.0, "far too")]


def test_question_stream_reads_its_vectors_once_for_all_batches(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch
    vectors = clustered(spark, 30, 10, "query_vec_id").withColumn("query_id", F.col("query_vec_id"))
    counted = vectors.mapInPandas(count, vectors.schema)
    index = clustered(spark, 20, 11, "vec_id").select("vec_id", F.lit(1).cast("long").alias("doc_id"), F.lit(0).alias("chunk_no"), "embedding")
    documents = spark.createDataFrame([(1, "a.md", "made-up text")], "doc_id long, source string, text string")
    inbox = str(tmp_path / "inbox")
    # Made-up questions, one file each.
    for i in range(3):
        spark.createDataFrame([(i, "What is the pricing trend?")], "query_id long, query string").coalesce(1).write.mode("append").parquet(inbox)
    stream = spark.readStream.schema("query_id long, query string").option("maxFilesPerTrigger", 1).parquet(inbox)
    out = str(tmp_path / "prompts")
    start_question_prompts(stream, counted, index, documents, out, str(tmp_path / "checkpoint")).awaitTermination()
    rows = read_question_prompts(spark, out).collect()
    assert len(rows) == 3 and all("made-up text" in r.context for r in rows)
    assert read.value <= 2 * 30  # a checkpoint computes its rows twice
