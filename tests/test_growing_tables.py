"""Tables that grow by runs: empty versions, runs without rows, failed runs and small loads."""

import glob
import json
import os

import pytest

from shopgrain.models.standins import hashing_encoder
from shopgrain.plans import merges
from shopgrain.sources import corpus, run_log
from shopgrain.sources.reviews import read_review_lines

DOCS = "doc_id long, file_name string, updated_at timestamp, text string"
REVIEWS = "review_id long, category string, text string, rating double, overall double"


def index_files(spark, root):
    return sorted(r.source for r in merges.read_knowledge_index(spark, root).select("source").distinct().collect())


def test_index_without_any_file_is_a_version(spark, tmp_path):
    # Made-up documents: both files lose their text, later one comes back.
    root = str(tmp_path)
    docs = spark.sql("SELECT 1L doc_id, 'a.md' file_name, timestamp'2024-01-01' updated_at, 'alpha' text "
                     "UNION ALL SELECT 2L, 'b.md', timestamp'2024-01-01', 'beta'")
    gone = docs.unionByName(spark.sql("SELECT doc_id + 2 doc_id, concat(x, '.md') file_name, timestamp'2024-02-01' updated_at, "
                                      "CAST(NULL AS string) text FROM VALUES (1L, 'a'), (2L, 'b') t(doc_id, x)"))
    back = gone.unionByName(spark.sql("SELECT 5L doc_id, 'b.md' file_name, timestamp'2024-03-01' updated_at, 'new' text"))
    for version, load, files in ((1, docs, ["a.md", "b.md"]), (2, gone, []), (2, gone, []), (3, back, ["b.md"])):
        assert merges.upsert_knowledge_index(spark, load, root, hashing_encoder(8)) == version
        assert index_files(spark, root) == files


def test_first_index_may_be_empty(spark, tmp_path):
    none = spark.createDataFrame([], DOCS)
    assert merges.upsert_knowledge_index(spark, none, str(tmp_path), hashing_encoder(8)) == 1
    assert index_files(spark, str(tmp_path)) == []


@pytest.fixture
def templates(spark, sf01):
    return spark.read.parquet(os.path.join(sf01, "prompt_templates.parquet"))


def made_up_reviews(spark, ids):
    return spark.createDataFrame([(i, "Books", f"good price {i}", 5.0, None) for i in ids], REVIEWS)


def test_runs_that_add_nothing_count(spark, templates, tmp_path):
    out = str(tmp_path / "corpus")
    assert merges.append_corpus(spark, made_up_reviews(spark, [1]).limit(0), templates, out) == 0
    assert merges.read_appended_corpus(spark, out).count() == 0
    assert merges.append_corpus(spark, made_up_reviews(spark, [1, 2]), templates, out) == 2
    assert {r.added_by for r in merges.read_appended_corpus(spark, out).collect()} == {2}


def test_failed_run_leaves_nothing_to_readers(spark, templates, tmp_path, monkeypatch):
    out = str(tmp_path / "corpus")
    merges.append_corpus(spark, made_up_reviews(spark, [1, 2]), templates, out)

    def fail(*_):
        raise OSError("the run ends here")
    with monkeypatch.context() as m:
        m.setattr(merges, "finish_run", fail)
        with pytest.raises(OSError):
            merges.append_corpus(spark, made_up_reviews(spark, range(1, 40)), templates, out)
    assert merges.read_appended_corpus(spark, out).count() == 2
    assert sum(corpus.read_corpus(spark, os.path.join(out, f"{s}.jsonl")).count() for s in ("train", "val", "test")
               if glob.glob(os.path.join(out, f"{s}.jsonl", "run=*", "*.txt"))) == 2
    assert merges.append_corpus(spark, made_up_reviews(spark, range(1, 40)), templates, out) == 37
    texts = [r.text for r in merges.read_appended_corpus(spark, out).collect()]
    lines = [json.loads(r.value)["text"] for s in ("train", "val", "test") for r in merges.read_appended_lines(spark, out, s).collect()]
    assert len(texts) == 39 and sorted(texts) == sorted(lines)


def test_small_load_reads_only_its_own_keys(spark, tmp_path):
    table = str(tmp_path / "labels")
    assert merges.merge_labelled_reviews(spark, made_up_reviews(spark, range(3000)), table) == 3000
    known = run_log.written_keys(made_up_reviews(spark, [7, 5000]), "review_id", table)
    assert [r.review_id for r in known.collect()] == [7]
    # Files of other folders are overwritten with garbage here: a merge of one known review never opens them.
    folder = spark.createDataFrame([(7,)], "review_id long").select(run_log._folder("review_id")).first()[0]
    for f in glob.glob(f"{table}/keys/folder=*/run=*/*.parquet"):
        if f"/folder={folder}/" not in f:
            with open(f, "wb") as out:
                out.write(b"damaged on purpose")
    assert merges.merge_labelled_reviews(spark, made_up_reviews(spark, [7]), table) == 0


def test_lines_are_numbered_across_pieces_of_a_file(spark, tmp_path):
    # Made-up lines: equal ones in one file, in two folders and in two categories.
    lines = {"Books/a.jsonl": [f'{{"rating": {i % 3}}}' for i in range(900)], "Books/more/a.jsonl": ['{"rating": 1}'] * 5 + [""],
             "Toys/a.jsonl": ['{"rating": 1}'] * 700}
    for name, rows in lines.items():
        path = tmp_path / "raw_input" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(rows) + "\n")
    ids = []
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    for size in ("500", "3000", "128MB"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        got, _ = read_review_lines(spark, str(tmp_path), ["Books", "Toys"])
        rows = got.collect()
        ids.append(sorted((r.line_id, r.category, r.line_no, r.line) for r in rows))
        assert sorted(r.line_no for r in rows if r.category == "Toys") == list(range(1, 701))
        assert all(r.line == lines["Books/a.jsonl"][r.line_no - 1] for r in rows if r.category == "Books" and r.line_no > 6)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")
    assert ids[0] == ids[1] == ids[2] and len({r[0] for r in ids[0]}) == len(ids[0])
