"""Token files read back exactly, whole and one document at a time."""

import os
import random

import numpy as np
import pytest

from shopgrain.llm import token_files as T

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not TOKENIZERS, reason="no tokenizer files")


def made_up_texts():
    """Invented words between all kinds of white space, and a text that looks like a control string."""
    rnd = random.Random(3)
    parts = ["a", "it's", "'ll", "won't.", "x1y", "É", "日本", "1,000", "m²", "_", "\n", "\t", " ", "  ", " ", "\x1c", "\x85", " ", " ", "word", "Word."]
    return [None, "", " ", "<|endoftext|> b", " ".join(f"w{i * i}" for i in range(30_000))] + ["".join(rnd.choices(parts, k=40)) for _ in range(400)]


@pytest.mark.parametrize("name, end_id", [("byte_bpe_50k.json", 2), ("word_bpe_49k.json", 70_000)])
def test_ids_are_read_back(spark, tmp_path, name, end_id):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(os.path.join(TOKENIZERS, name))
    plain.encode_special_tokens = True
    texts = made_up_texts()
    ids = [None, 5, 5, *range(-3, len(texts) - 6)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in zip(ids, texts)], "doc_id long, text string, ids int").repartition(7)
    folder = str(tmp_path / "tokens")
    T.write_token_files(docs, folder, os.path.join(TOKENIZERS, name), end_id)
    got, start = T.read_token_files(spark, folder).orderBy("start").collect(), 0
    expected = sorted(zip(ids, texts), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    assert len(got) == len(texts)
    for row, (doc_id, text) in zip(got, expected):
        tokens = plain.encode(text or "", add_special_tokens=False).ids + [end_id]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(tokens))
        assert np.frombuffer(row.ids, "<u4").tolist() == tokens
        start += len(tokens)
    manifest = spark.read.parquet(folder + "/manifest").first()
    file = T.TokenFile(folder, manifest.file, T.read_dictionary(folder))
    one = next(r for r in got if r.doc_id == int(file.doc_ids[-1]) and r.n_tokens == file.counts[-1])
    assert file.documents(len(file) - 1, len(file))[0].tolist() == np.frombuffer(one.ids, "<u4").tolist()
    with pytest.raises(ValueError):
        T.TokenFile(folder, manifest.file, b"another dictionary")


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    T.write_token_files(docs, str(tmp_path / "none"), os.path.join(TOKENIZERS, "byte_bpe_50k.json"), 2)
    assert T.read_token_files(spark, str(tmp_path / "none")).count() == 0
