"""Edge cases of the row rules on small rows built here."""

import pytest
from pyspark.sql import functions as F

from shopgrain.functions import layouts as L
from shopgrain.functions import text as T
from shopgrain.operators import prepare, retrieval
from shopgrain.sources import json_fields


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).collect()[0]["r"]


def test_normalize_trims_spaces_only(spark):
    assert one(spark, T.normalize_text, "  A\t ") == "a\t"


@pytest.mark.parametrize("text,topic", [("price and delivery", "Pricing"), ("overpriced", "Pricing"),
                                        ("late delivery", "Logistics"), ("pricing", "Quality")])
def test_topic_rules(spark, text, topic):
    assert one(spark, T.detect_topic, text) == topic


@pytest.mark.parametrize("rating,label", [(4.0, "positive"), (3.9, "neutral"), (2.5, "neutral"), (2.0, "negative"),
                                          (0.0, "negative"), (None, "neutral")])
def test_sentiment(spark, rating, label):
    assert one(spark, T.rating_sentiment, rating, "v double") == label


@pytest.mark.parametrize("rating,overall,stars", [(4.9, None, 4), (0.0, 2.0, 2), (0.0, None, 3), (None, 0.0, 0),
                                                  (None, None, 3)])
def test_whole_stars(spark, rating, overall, stars):
    df = spark.createDataFrame([(rating, overall)], "rating double, overall double")
    assert df.select(T.whole_stars("rating", "overall").alias("s")).collect()[0]["s"] == stars


def test_quote_snippet_limits(spark):
    assert one(spark, T.quote_snippet, "x" * 40) == "x" * 40
    assert one(spark, T.quote_snippet, "x" * 41) == "x" * 40 + "..."
    assert one(spark, T.quote_snippet, " a\nb\t") == "a b"


@pytest.mark.parametrize("text,label", [("Strengths, threats", "Neutral"), ("poorly", "Negative"),
                                        ("opportunities", "Positive")])
def test_keyword_polarity(spark, text, label):
    assert one(spark, T.keyword_polarity, text) == label


@pytest.mark.parametrize("text,cat", [("Books then Electronics", "Books"), ("books", "Other"), ("Books_2", "Other"),
                                      ("éBooks", "Other"), ("(Pet_Supplies)", "Pet_Supplies")])
def test_extract_category(spark, text, cat):
    assert one(spark, T.extract_category, text) == cat


@pytest.mark.parametrize("query,flag", [("primer", True), ("one trend", False), ("Market Trend", True)])
def test_needs_retrieval(spark, query, flag):
    assert one(spark, T.needs_retrieval, query) is flag


def test_extract_response(spark):
    assert one(spark, T.extract_response, "a### Response: b ### Response:\n c </s> ") == "c </s>"
    assert one(spark, T.extract_response, " no marker ") == "no marker"
    assert one(spark, T.extract_response, "x### Response:") == ""


def test_fill_instruction_single_pass(spark):
    df = spark.createDataFrame([("[Category]: [Context]!", "has [Category] inside", "Books")],
                               "t string, ctx string, cat string")
    got = df.select(L.fill_instruction(F.col("t"), F.col("ctx"), F.col("cat")).alias("r")).collect()[0]["r"]
    assert got == "Books: has [Category] inside!"
    lit = df.select(L.compile_template("[Category]: [Context]!", F.col("ctx"), F.col("cat")).alias("r")).collect()
    assert lit[0]["r"] == got


def test_chunks_concatenate_back(spark):
    texts = ["", "a" * 300, "b" * 301, "x😀\r\n" * 200, None]
    df = spark.createDataFrame([(i, "s", t) for i, t in enumerate(texts)], "doc_id long, source string, text string")
    rows = retrieval.chunk_documents(df).collect()
    by_doc = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.chunk_no)):
        by_doc.setdefault(r.doc_id, []).append(r.chunk)
    assert 0 not in by_doc and 4 not in by_doc
    assert len(by_doc[1]) == 1 and len(by_doc[2]) == 2
    assert "".join(by_doc[3]) == texts[3]


def test_cap_counts_null_rows(spark):
    df = spark.createDataFrame([(1, "c", "a"), (2, "c", None), (3, "c", "b"), (4, "c", "c"), (5, "d", "z")],
                               "review_id long, category string, text string")
    kept = prepare.drop_null_text(prepare.cap_per_category(df, n=3))
    assert sorted((r.category, r.text) for r in kept.collect()) == [("c", "a"), ("c", "b"), ("d", "z")]


def test_cap_keeps_exactly_n_with_copies(spark):
    rows = [(1, "c", "a"), (2, "c", "b"), (2, "c", "b"), (3, "c", "x")]
    df = spark.createDataFrame(rows, "review_id long, category string, text string")
    assert prepare.cap_per_category(df, n=2).count() == 2
    assert prepare.cap_per_category(df, n=3).count() == 3


def test_cap_with_hot_copy_group(spark):
    # One review id repeated many times sits across the cut-off.
    rows = [(1, "c", "a")] + [(2, "c", "hot")] * 50 + [(3, "c", "z"), (4, "d", "q")]
    df = spark.createDataFrame(rows, "review_id long, category string, text string").repartition(4)
    kept = prepare.cap_per_category(df, n=10, single_key_rows=2).collect()
    c = sorted(r.review_id for r in kept if r.category == "c")
    assert c == [1] + [2] * 9
    assert [r.review_id for r in kept if r.category == "d"] == [4]
    assert prepare.cap_per_category(df, n=51).filter("category = 'c'").count() == 51
    assert prepare.cap_per_category(df, n=500).count() == 53


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_cap_matches_brute_force(spark, seed):
    import random
    rng = random.Random(seed)
    rows = []
    for k in range(300):
        group = rng.choice(["g1", "g1", "g1", "g2", "g3", None])
        text = None if rng.random() < 0.1 else f"t{k}"
        rows += [(k, group, text)] * rng.choice([1, 1, 1, 2, 5])
    rng.shuffle(rows)
    n = rng.choice([1, 7, 40, 120, 1000])
    df = spark.createDataFrame(rows, "review_id long, category string, text string").repartition(5)
    got = sorted(((r.category or ""), r.review_id) for r in prepare.cap_per_category(df, n=n, single_key_rows=seed * 20).collect())
    want = []
    for g in {r[1] for r in rows}:
        keys = sorted(r[0] for r in rows if r[1] == g)[:n]
        want += [((g or ""), k) for k in keys]
    assert got == sorted(want)


@pytest.mark.parametrize("first", [1, 2 ** 60, 2 ** 63 - 10_001])
def test_cap_keeps_exactly_the_first_rows_of_any_bigint_id(spark, first):
    rows = spark.range(first, first + 10_000).selectExpr("id as review_id", "'a' as category")
    for single in (1_000_000, 50):  # with one range, and with ever smaller ones
        kept = [r.review_id for r in prepare.cap_per_category(rows, n=97, single_key_rows=single).collect()]
        assert sorted(kept) == list(range(first, first + 97))


def test_only_decimal_strings_are_numbers(spark):
    lines = {'{"r": "4.0"}': 4.0, '{"r": "NaN"}': None, '{"r": "Infinity"}': None, '{"r": "5d"}': None, '{"r": " 3 "}': 3.0}
    rows = spark.createDataFrame([(k,) for k in lines], "line string")
    got = rows.select("line", json_fields.number_member(json_fields.parse_line(F.col("line")), "r").alias("n")).collect()
    assert {r.line: r.n for r in got} == lines
