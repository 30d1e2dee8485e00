import pytest

from shopgrain.plans import corpus as PC
from shopgrain.plans import corpus_sql as S

from .compare import assert_same, duck

CASES = [
    (PC.run_read_example_lines, S.READ_EXAMPLE_LINES_SQL),
    (PC.run_example_features, S.EXAMPLE_FEATURES_SQL),
    (PC.run_keyword_polarity, S.KEYWORD_POLARITY_SQL),
    (PC.run_extract_category, S.EXTRACT_CATEGORY_SQL),
    (PC.run_polarity_distribution, S.POLARITY_DISTRIBUTION_SQL),
    (PC.run_corpus_category_counts, S.CORPUS_CATEGORY_COUNTS_SQL),
    (PC.run_corpus_summary, S.CORPUS_SUMMARY_SQL),
    (PC.run_length_histogram, S.LENGTH_HISTOGRAM_SQL),
    (PC.run_length_boxplot, S.LENGTH_BOXPLOT_SQL),
    (PC.run_write_corpus_splits, S.WRITE_CORPUS_SPLITS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.001"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, scale, run, sql):
    root = f"{data_dir}/{scale}"
    assert_same(run(spark, root), duck(root), sql)


def test_odd_tables(spark, data_dir):
    """The small copy with nulls, repeated rows and repeated keys, when it is present."""
    import os
    root = os.path.join(data_dir, "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd tables")
    for run, sql in CASES:
        assert_same(run(spark, root), duck(root), sql)
