import pytest

from shopgrain.plans import evaluation as PE
from shopgrain.plans import evaluation_sql as ES
from shopgrain.plans import retrieval as PR
from shopgrain.plans import retrieval_sql as RS

from .compare import assert_same, duck

CASES = [
    (PR.run_knn_join, RS.KNN_JOIN_SQL),
    (PR.run_attach_passages, RS.ATTACH_PASSAGES_SQL),
    (PR.run_dedupe_hits, RS.DEDUPE_HITS_SQL),
    (PR.run_assemble_context, RS.ASSEMBLE_CONTEXT_SQL),
    (PR.run_gated_retrieval, RS.GATED_RETRIEVAL_SQL),
    (PR.run_build_chat_prompt, RS.BUILD_CHAT_PROMPT_SQL),
    (PR.run_clean_questions, RS.CLEAN_QUESTIONS_SQL),
    (PR.run_needs_retrieval, RS.NEEDS_RETRIEVAL_SQL),
    (PR.run_read_knowledge_docs, RS.READ_KNOWLEDGE_DOCS_SQL),
    (PR.run_chunk_documents, RS.CHUNK_DOCUMENTS_SQL),
    (PR.run_index_stats, RS.INDEX_STATS_SQL),
    (PE.run_extract_response, ES.EXTRACT_RESPONSE_SQL),
    (PE.run_format_eval_prompt, ES.FORMAT_EVAL_PROMPT_SQL),
    (PE.run_compare_responses, ES.COMPARE_RESPONSES_SQL),
    (PE.run_generation_error_summary, ES.GENERATION_ERROR_SUMMARY_SQL),
    (PE.run_loss_curves, ES.LOSS_CURVES_SQL),
    (PE.run_loss_summary, ES.LOSS_SUMMARY_SQL),
    (PE.run_training_report_job, ES.LOSS_SUMMARY_SQL),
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
