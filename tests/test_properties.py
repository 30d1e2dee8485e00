"""Properties of queries whose exact output is open: counts, laws, bounds and brute force."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopgrain.operators import inference, retrieval, sampling
from shopgrain.plans import corpus as PC
from shopgrain.plans import retrieval as PR
from shopgrain.plans import reviews as PV


def test_holdout_is_exact_and_stable(spark, sf01):
    df = PC.train_examples(spark, sf01)
    n = df.count()
    a = sampling.holdout_split(df, "line_id", 0.1, 42)
    b = sampling.holdout_split(df.repartition(7), "line_id", 0.1, 42)
    assert a.filter("part = 'eval'").count() == math.ceil(0.1 * n)
    assert sorted(r[0] for r in a.filter("part = 'eval'").select("line_id").collect()) == \
        sorted(r[0] for r in b.filter("part = 'eval'").select("line_id").collect())


def test_take_subset_order_and_shortfall(spark, sf01):
    df = PC.train_examples(spark, sf01)
    got = [r.line_id for r in sampling.take_subset(df, 5, PC.FILE_ORDER).collect()]
    want = [r.line_id for r in df.orderBy(*PC.FILE_ORDER).limit(5).collect()]
    assert sorted(got) == sorted(want)
    with pytest.raises(ValueError):
        sampling.take_subset(df, 10**6, PC.FILE_ORDER)


def test_preview_is_one_input_row(spark, sf01):
    rows = PC.run_preview_sample(spark, sf01).collect()
    assert len(rows) == 1
    assert rows == PC.run_preview_sample(spark, sf01).collect()


def test_split_shares_and_task_shares(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    splits = PV.run_assign_splits(spark, root)
    n = splits.count()
    for name, w in (("train", 0.8), ("val", 0.1), ("test", 0.1)):
        share = splits.filter(F.col("split") == name).count() / n
        assert abs(share - w) <= 4 * math.sqrt(w * (1 - w) / n)
    tasks = PV.run_task_assignment(spark, root)
    m = 7
    for row in tasks.groupBy("template_id").count().collect():
        assert abs(row["count"] / n - 1 / m) <= 4 * math.sqrt((1 / m) * (1 - 1 / m) / n)


@pytest.mark.parametrize("run", [PV.run_swot_report, PV.run_risk_report, PV.run_strengths_report,
                                 PV.run_competitor_report, PV.run_trend_report, PV.run_brief_report])
def test_reports_quote_once_a_third(spark, data_dir, run):
    root = os.path.join(data_dir, "sf0.1")
    inputs = PV.inputs(spark, root).select("review_id", "category", "quote")
    rep = run(spark, root).join(inputs.dropDuplicates(["review_id"]), "review_id")
    rows = rep.filter(F.length("quote") > 3).collect()
    n = len(rows)
    quoting = 0
    for r in rows:
        first = r.report.split("\n")[0]
        assert first.startswith("## ") and r.category in first
        hits = r.report.count(f"'{r.quote}'")
        assert hits <= 1
        quoting += hits
    assert abs(quoting / n - 1 / 3) <= 4 * math.sqrt((2 / 9) / n)


def test_knn_matches_numpy(spark):
    rng = np.random.default_rng(7)
    q = rng.normal(size=(20, 8)).astype(np.float32)
    c = rng.normal(size=(50, 8)).astype(np.float32)
    c[10] = c[11]  # an exact tie, broken by the smaller key
    qdf = spark.createDataFrame([(i, q[i].tolist()) for i in range(20)], "query_vec_id long, embedding array<float>")
    cdf = spark.createDataFrame([(100 + j, c[j].tolist()) for j in range(50)], "vec_id long, embedding array<float>")
    got = retrieval.knn_join(qdf, cdf, 3, tile_rows=16).collect()
    d = ((q[:, None, :].astype(np.float64) - c[None, :, :].astype(np.float64)) ** 2).sum(-1)
    for r in got:
        order = np.lexsort((np.arange(50), d[r.query_vec_id]))
        assert r.vec_id == 100 + order[r.rank - 1]
        assert abs(r.distance - d[r.query_vec_id, order[r.rank - 1]]) < 1e-9
    assert len(got) == 60


def test_approx_knn_recall(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    exact = PR.run_knn_join(spark, root).select("query_vec_id", "vec_id").collect()
    approx = PR.run_approx_knn_join(spark, root).collect()
    want = {(r.query_vec_id, r.vec_id) for r in exact}
    got = {(r.query_vec_id, r.vec_id) for r in approx}
    assert len(got & want) >= 0.9 * len(want)
    per_query = {}
    for r in approx:
        per_query[r.query_vec_id] = per_query.get(r.query_vec_id, 0) + 1
    assert set(per_query.values()) == {3}


class FailingOnMarker:
    """Made-up model for the test: raises on prompts containing 'boom'."""

    def __call__(self, prompt, **params):
        if "boom" in prompt:
            raise RuntimeError("model exploded")
        return "  ok  "


def failing_model():
    return FailingOnMarker()


def test_batch_generate_records_failures(spark):
    df = spark.createDataFrame([(1, "fine"), (2, "boom"), (3, "also fine")], "query_id long, prompt string")
    rows = {r.query_id: r for r in inference.batch_generate(df, "prompt", failing_model, keep=("query_id",)).collect()}
    assert rows[1].response == "ok" and rows[1].error is None
    assert rows[2].response is None and rows[2].error.startswith("ERROR: ")
    assert rows[3].response == "ok"


def test_kmeans_step_moves_centroids_to_means(spark):
    rng = np.random.default_rng(3)
    a = rng.normal(loc=5.0, size=(40, 4))
    b = rng.normal(loc=-5.0, size=(60, 4))
    pts = np.vstack([a, b]).astype(np.float32)
    df = spark.createDataFrame([(i, pts[i].tolist()) for i in range(100)], "vec_id long, embedding array<float>") \
        .repartition(5)
    start = np.array([[1.0, 1.0, 1.0, 1.0], [-1.0, -1.0, -1.0, -1.0]])
    got = retrieval.refine_centroids(df, start, "embedding", steps=1)
    assert np.allclose(got[0], pts[:40].astype(np.float64).mean(0), atol=1e-5)
    assert np.allclose(got[1], pts[40:].astype(np.float64).mean(0), atol=1e-5)


class SlowOnMarker:
    """Made-up model for the test: sleeps past the timeout on prompts containing 'slow'."""

    def __call__(self, prompt, **params):
        import time
        if "slow" in prompt:
            time.sleep(3)
        return f" {prompt} "


def slow_model():
    return SlowOnMarker()


@pytest.mark.parametrize("concurrency", [1, 3])
def test_batch_generate_times_out_per_call(spark, concurrency):
    df = spark.createDataFrame([(i, "slow" if i == 2 else f"p{i}") for i in range(6)], "query_id long, prompt string")
    out = inference.batch_generate(df.coalesce(1), "prompt", slow_model, keep=("query_id",), timeout_s=1.0,
                                   concurrency=concurrency)
    rows = {r.query_id: r for r in out.collect()}
    assert rows[2].response is None and "timed out" in rows[2].error
    assert all(rows[i].response == f"p{i}" and rows[i].error is None for i in (0, 1, 3, 4, 5))


@pytest.mark.parametrize("n", [1, 37, 120, 203])
def test_take_subset_matches_sorted_prefix(spark, sf01, n):
    df = PC.train_examples(spark, sf01)
    if df.count() < n:
        pytest.skip("not enough rows")
    got = sorted(r.line_id for r in sampling.take_subset(df, n, PC.FILE_ORDER).collect())
    want = sorted(r.line_id for r in df.orderBy(*PC.FILE_ORDER).limit(n).collect())
    assert got == want


def test_take_subset_many_files(spark):
    rows = [(f"part-{i % 13:05d}", i // 13, i) for i in range(500)]
    df = spark.createDataFrame(rows, "part_file string, line_no long, line_id long")
    for n in (1, 13, 14, 250, 500):
        got = sorted(r.line_id for r in sampling.take_subset(df, n, PC.FILE_ORDER, single_key_rows=40).collect())
        assert got == sorted(r[2] for r in sorted(rows)[:n])


@pytest.mark.parametrize("n,test_size", [(1, 0.1), (9, 0.1), (10, 0.1), (11, 0.1), (70000, 0.1), (5, 0.0)])
def test_holdout_sizes(spark, n, test_size):
    df = spark.range(n).withColumnRenamed("id", "line_id")
    parts = sampling.holdout_split(df, "line_id", test_size, 42).groupBy("part").count().collect()
    counts = {r["part"]: r["count"] for r in parts}
    assert counts.get("eval", 0) == math.ceil(test_size * n)
    assert counts.get("train", 0) == n - math.ceil(test_size * n)
