"""Physical plan shapes: no pairwise products, no single-partition windows, no row-wise Python."""

import json
import re

import pytest

from shopgrain.plans import corpus as PC
from shopgrain.plans import corpus_job as PJ
from shopgrain.plans import evaluation as PE
from shopgrain.plans import quality as PQ
from shopgrain.plans import retrieval as PR
from shopgrain.plans import reviews as PV

# Plans that write or run model stand-ins are left out (they are checked by their results).
SKIP = {"run_review_corpus_job", "run_corpus_profile_job", "run_write_corpus_splits", "run_finetune_dataset_job",
        "run_take_subset", "run_knowledge_index_job", "run_batch_answer_job", "run_training_report_job",
        "run_model_comparison_job", "run_batch_generate", "run_training_set_job"}
RUNS = [getattr(m, n) for m in (PV, PC, PJ, PR, PE, PQ) for n in dir(m)
        if n.startswith("run_") and n not in SKIP and callable(getattr(m, n)) and getattr(m, n).__module__ == m.__name__]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def plan_nodes(df):
    """Physical plan nodes as JSON objects (the whole tree, before adaptive changes)."""
    plan = df._jdf.queryExecution().executedPlan()
    if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        plan = plan.inputPlan()
    return json.loads(plan.toJSON())


def node_classes(df):
    return {n["class"].rsplit(".", 1)[-1] for n in plan_nodes(df)}


def global_windows(df):
    return [n for n in plan_nodes(df) if n["class"].endswith("WindowExec") and not n.get("partitionSpec")]


@pytest.mark.parametrize("run", RUNS, ids=[r.__name__ for r in RUNS])
def test_plan_shape(spark, sf01, run):
    df = run(spark, sf01)
    classes = node_classes(df)
    assert not classes & {"CartesianProductExec", "BroadcastNestedLoopJoinExec", "BatchEvalPythonExec"}
    assert not global_windows(df)
    assert "RoundRobinPartitioning" not in plan_text(df)


@pytest.mark.parametrize("run", [PJ.run_build_corpus, PV.run_generate_examples, PV.run_eda_report,
                                 PC.run_example_features])
def test_no_python_in_text_work(spark, sf01, run):
    classes = node_classes(run(spark, sf01))
    assert not {c for c in classes if "Python" in c or "Pandas" in c or "Arrow" in c}


def test_scan_reads_only_needed_columns(spark, sf01):
    plan = plan_text(PV.run_split_counts(spark, sf01))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "title" not in schema and "user_id" not in schema and "text" in schema


def test_window_pattern_detects_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    bad = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    good = spark.range(10).withColumn("r", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert global_windows(bad)
    assert not global_windows(good)
    assert "MapInPandasExec" in node_classes(spark.range(3).mapInPandas(lambda it: it, "id long"))
