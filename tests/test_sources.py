"""File sources: JSONL review folders and corpora round-trip through a fresh folder."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopgrain.sources import corpus as C
from shopgrain.sources import knowledge as K
from shopgrain.sources import reviews as RV

# Made-up review lines for the test, with the dirty cases raw files have.
LINES = {
    "Books": ['{"overall": "4.0", "text": "Fine Book"}', '{"overall": 2, "text": null}', "",
              '{"overall": 5, "text": "cut off', '  {"overall": 1.5, "text": "Meh"}  '],
    "Electronics": ['{"rating": 3.0, "text": "ok", "images": []}', '{"rating": 0, "text": "zero"}',
                    '{"rating": true, "text": 7}'],
    "Home_Improvement": ['{"score": 5.0, "text": "no stars"}'],
}


@pytest.fixture()
def raw_root():
    root = tempfile.mkdtemp(prefix="shopgrain-raw-")
    for cat, lines in LINES.items():
        folder = os.path.join(root, "raw_input", cat)
        os.makedirs(folder)
        with open(os.path.join(folder, f"{cat}.jsonl"), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    return root


def test_load_categories_reads_each_with_its_fields(spark, raw_root):
    reviews, skipped = RV.load_categories(spark, raw_root, ["Books", "Electronics", "Home_Improvement", "Missing"])
    assert sorted(skipped) == ["Home_Improvement", "Missing"]
    got = sorted(((r.category, r.text, r.rating, r.overall) for r in reviews.collect()), key=repr)
    assert got == sorted([
        ("Books", "Fine Book", None, 4.0), ("Books", None, None, 2.0), ("Books", None, None, None),
        ("Books", "Meh", None, 1.5),
        ("Electronics", "ok", 3.0, None), ("Electronics", "zero", 0.0, None), ("Electronics", None, None, None),
    ], key=repr)


def test_no_category_loads(spark, raw_root):
    with pytest.raises(RuntimeError):
        RV.load_categories(spark, raw_root, ["Home_Improvement", "Missing"])


def test_corpus_round_trip(spark):
    # Made-up examples for the test: newlines, quotes, non-ASCII and an empty text.
    texts = ["### System:\nhi\n\n### Response:\nok", 'quote " and \\ slash', "café 😀 ünï", ""]
    df = spark.createDataFrame([(s, t) for s in ("train", "val", "test") for t in texts], "split string, text string")
    out = tempfile.mkdtemp(prefix="shopgrain-corpus-")
    C.write_corpus(df, out)
    back = C.read_corpus_splits(spark, out)
    assert sorted((r.split, r.text) for r in back.collect()) == sorted((r.split, r.text) for r in df.collect())
    for split in ("train", "val", "test"):
        for name in os.listdir(os.path.join(out, f"{split}.jsonl")):
            if name.startswith("part-"):
                with open(os.path.join(out, f"{split}.jsonl", name), encoding="utf-8") as fh:
                    for line in fh:
                        assert list(json.loads(line)) == ["text"]


def test_quarantine_keeps_line_ids(spark):
    # Made-up corpus lines for the test.
    lines = [(1, '{"text": "a"}'), (2, "   "), (3, '{"text": 5}'), (4, '{"text": null}'), (5, '{"x": 1}'),
             (6, '{"text": "b"'), (7, '[1]'), (8, ' {"text": " keep spaces ", "extra": 1} ')]
    df = spark.createDataFrame(lines, "line_id long, line string")
    valid, quarantine = C.read_example_lines(df)
    assert sorted((r.line_id, r.text) for r in valid.collect()) == [(1, "a"), (8, " keep spaces ")]
    assert sorted(r.line_id for r in quarantine.collect()) == [3, 4, 5, 6, 7]
    assert quarantine.filter(F.col("reason").isNull()).count() == 0


def test_knowledge_files_skip_missing(spark):
    folder = tempfile.mkdtemp(prefix="shopgrain-docs-")
    a = os.path.join(folder, "a.md")
    with open(a, "w", encoding="utf-8", newline="") as fh:
        fh.write("# A\r\nline two\rend")  # made-up document with mixed line ends
    df = K.read_knowledge_files(spark, [a, os.path.join(folder, "missing.md")])
    rows = df.collect()
    assert [(r.source, r.text) for r in rows] == [("a.md", "# A\nline two\nend")]


def test_corpus_job_command_line(spark, raw_root):
    from shopgrain.plans import corpus_job
    out = os.path.join(tempfile.mkdtemp(prefix="shopgrain-job-"), "out")
    corpus_job.main(["--input-root", raw_root, "--output-path", out, "--categories",
                     "Books,Electronics,Home_Improvement,Missing", "--max-per-category", "3"])
    examples = spark.read.parquet(os.path.join(out, "examples"))
    # Books: first 3 parsed lines by id, one has null text; Electronics: 3 lines, one null text.
    assert examples.filter("category = 'Books'").count() == 1
    assert examples.filter("category = 'Electronics'").count() == 2
    back = C.read_corpus_splits(spark, out)
    assert back.count() == examples.count()
    report = {r.category: r.reason for r in spark.read.parquet(os.path.join(out, "load_report")).collect()}
    assert report == {"Books": None, "Electronics": None, "Home_Improvement": "no rating field"}
