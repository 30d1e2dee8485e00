import os

import pytest

from shopgrain.plans import corpus_job as PJ
from shopgrain.plans import reviews as PV
from shopgrain.plans import reviews_sql as S

from .compare import assert_same, duck

CASES = [
    (PV.run_clean_reviews, S.CLEAN_REVIEWS_SQL),
    (PV.run_detect_topic, S.DETECT_TOPIC_SQL),
    (PV.run_rating_sentiment, S.RATING_SENTIMENT_SQL),
    (PV.run_context_snippet, S.CONTEXT_SNIPPET_SQL),
    (PV.run_quote_snippet, S.QUOTE_SNIPPET_SQL),
    (PV.run_generation_inputs, S.GENERATION_INPUTS_SQL),
    (PV.run_cap_per_category, S.CAP_PER_CATEGORY_SQL),
    (PV.run_assign_splits, S.ASSIGN_SPLITS_SQL),
    (PV.run_split_counts, S.SPLIT_COUNTS_SQL),
    (PV.run_category_distribution, S.CATEGORY_DISTRIBUTION_SQL),
    (PV.run_sentiment_balance, S.SENTIMENT_BALANCE_SQL),
    (PV.run_topic_distribution, S.TOPIC_DISTRIBUTION_SQL),
    (PV.run_length_stats, S.LENGTH_STATS_SQL),
    (PV.run_eda_report, S.EDA_REPORT_SQL),
    (PJ.run_parse_review_lines, S.PARSE_REVIEW_LINES_SQL),
    (PJ.run_union_review_sources, S.UNION_REVIEW_SOURCES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.001"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, scale, run, sql):
    root = f"{data_dir}/{scale}"
    assert_same(run(spark, root), duck(root), sql)


def test_odd_tables(spark, data_dir):
    """The small copy with nulls, repeated rows and repeated keys, when it is present."""
    root = os.path.join(data_dir, "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd tables")
    for run, sql in CASES:
        assert_same(run(spark, root), duck(root), sql)
