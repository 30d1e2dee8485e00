"""Data-quality reports over the review tables and a written corpus."""

from __future__ import annotations

from pyspark.sql import functions as F

from ..functions import text as T
from ..operators import quality as Q
from ..operators import retrieval as R
from . import retrieval as PR
from ..sources.knowledge import current_documents
from ..sources.reviews import line_fields
from ..sources.tables import read_table
from .corpus import valid_examples


def run_corpus_duplicates(spark, root):
    """Duplicates per split of a written corpus and texts that leak across splits."""
    return Q.corpus_duplicates(valid_examples(spark, root).select("split", "text"))


def run_review_resubmissions(spark, root):
    """Same reviewer, product and text submitted under more than one review id."""
    return Q.review_resubmissions(read_table(spark, root, "reviews"))


def run_late_arrivals(spark, root):
    """Per category: reviews arriving more than 30 days after they were written."""
    return Q.late_arrivals(read_table(spark, root, "reviews"))


def run_rating_field_report(spark, root):
    """Per category: raw lines with a rating key, an overall key, both or neither."""
    return Q.rating_field_report(line_fields(read_table(spark, root, "review_lines")))


def run_retrieval_coverage(spark, root):
    """Per current knowledge source: top-3 hits of gated questions, questions reached, rank-1 hits.

    Sources that no question reaches have a row of zeros.
    """
    questions = PR.cleaned_questions(spark, root).select("query_id", "query")
    wanted = questions.filter(T.needs_retrieval("query")).select("query_id")
    qv = PR.question_vectors(spark, root)
    first = qv.join(wanted, "query_id", "left_semi").groupBy("query_id").agg(F.min("query_vec_id").alias("query_vec_id"))
    q = qv.join(first, ["query_id", "query_vec_id"], "left_semi")
    index = PR.current_index_vectors(spark, root)
    hits = R.knn_join(q, index.select("vec_id", "doc_id", "chunk_no", "embedding"), PR.K, q_extra=("query_id",),
                      c_extra=("doc_id",))
    current, _ = current_documents(PR.docs(spark, root))
    return (current.select("doc_id", "source").join(hits, "doc_id", "left").groupBy("source")
            .agg(F.count("rank").alias("hits"), F.count_distinct("query_id").alias("questions"),
                 F.count_if(F.col("rank") == 1).alias("top_hits")))


def run_complaint_trends(spark, root):
    """Monthly share of negative reviews per category and topic."""
    return Q.complaint_trends(read_table(spark, root, "reviews"))


def run_category_themes(spark, root):
    """Words that set positive and negative reviews of a category apart."""
    return Q.category_themes(read_table(spark, root, "reviews"))


def run_split_stability(spark, root):
    """Share of review ids whose split changes from one corpus run to the next."""
    return Q.split_stability(read_table(spark, root, "corpus_splits"))


def run_retrieval_distance_profile(spark, root):
    """Per session: questions that need retrieval but lie far from every current knowledge chunk."""
    questions = PR.cleaned_questions(spark, root).filter(T.needs_retrieval("query"))
    vectors = (read_table(spark, root, "question_vectors").filter(F.col("embedding").isNotNull())
               .dropDuplicates(["query_id"]).join(questions.select("query_id"), "query_id", "left_semi"))
    return Q.distance_profile(questions, R.knn_join(vectors, PR.current_index_vectors(spark, root), 1, qkey="query_id"))
