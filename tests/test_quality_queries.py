import os

import pytest

from shopgrain.plans import corpus as PC
from shopgrain.plans import corpus_sql as CS
from shopgrain.plans import evaluation as PE
from shopgrain.plans import evaluation_sql as ES
from shopgrain.plans import quality as PQ
from shopgrain.plans import quality_sql as S

from .compare import assert_same, duck

CASES = [
    (PQ.run_corpus_duplicates, S.CORPUS_DUPLICATES_SQL),
    (PQ.run_review_resubmissions, S.REVIEW_RESUBMISSIONS_SQL),
    (PQ.run_late_arrivals, S.LATE_ARRIVALS_SQL),
    (PQ.run_rating_field_report, S.RATING_FIELD_REPORT_SQL),
    (PQ.run_complaint_trends, S.COMPLAINT_TRENDS_SQL),
    (PQ.run_split_stability, S.SPLIT_STABILITY_SQL),
    (PC.run_tokenized_length_profile, CS.TOKENIZED_LENGTH_PROFILE_SQL),
    (PE.run_tuning_effect_report, ES.TUNING_EFFECT_SQL),
    (PQ.run_category_themes, S.CATEGORY_THEMES_SQL),
    (PE.run_stopping_point_report, ES.STOPPING_POINTS_SQL),
    (PQ.run_retrieval_coverage, S.RETRIEVAL_COVERAGE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, scale, run, sql):
    root = os.path.join(data_dir, scale)
    if not os.path.isdir(root):
        pytest.skip("no such tables")
    assert_same(run(spark, root), duck(root), sql)
