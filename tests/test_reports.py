"""Reports, the training persona's layout, and rating rules of the corpus job, on rows made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from shopgrain.functions import layouts as L
from shopgrain.plans import corpus_job
from shopgrain.sources import reviews as RV

QUOTE = "made-up quote of the test"
N = 900


@pytest.fixture(scope="module")
def inputs(spark):
    return spark.range(N).select("id", (F.col("id") % 5 + 1).cast("int").alias("stars"))


def test_request_is_json_with_all_settings(spark):
    prompt = 'Quote " and dash —'
    got = spark.createDataFrame([(prompt,)], "p string").select(L.build_request("p")).collect()[0][0]
    assert json.loads(got) == {"model": "chat-model", "prompt": prompt, "stream": False, "options": {
        "temperature": 0.3, "top_p": 0.9, "num_ctx": 2048, "num_predict": 512}}


def test_corpus_job_keeps_rating_and_overall_apart(spark, tmp_path):
    lines = [(1, "Books", '{"text": "none", "overall": 0}'), (2, "Books", '{"text": "odd", "overall": "NaN"}'),
             (3, "Books", '{"text": "big", "overall": 99999999999}'), (4, "Toys", '{"text": "zero", "rating": 0}'),
             (5, "Toys", '{"text": "five", "rating": "5d"}'), (6, "Pets", "  ")]
    lines = spark.createDataFrame(lines, "line_id long, category string, line string")
    templates = spark.createDataFrame([(1, "swot_threats", "Risks? [Context]")],
                                      "template_id long, task_type string, instruction string")
    rows = corpus_job.review_corpus_job(spark, lines, templates, str(tmp_path / "out"), ["Books", "Toys", "Pets"])
    high = {row.line_id: "Risk level: HIGH" in row.text for row in rows.collect()}
    # An overall of 0 is 0 stars; a rating of 0, like no readable number, is 3 stars.
    assert high == {1: True, 2: False, 3: False, 4: False, 5: False}


def test_category_of_blank_lines_is_not_missing(spark):
    lines = spark.createDataFrame([(1, "Pets", "  "), (2, "Toys", '{"rating": 1}')],
                                  "line_id long, category string, line string")
    report = RV.load_categories_report(lines, ["Pets", "Toys", "Books"]).collect()
    assert {tuple(row) for row in report} == {("Pets", False, "no rating field", 0), ("Toys", True, None, 1),
                                              ("Books", False, "missing", 0)}
