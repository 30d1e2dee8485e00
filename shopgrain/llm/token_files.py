"""Token ids of a corpus in binary files, with quick access to single documents.

Documents are written in ascending order of their ids. Each one's token ids are serialized and
compressed alone, against a zstandard dictionary that all files share, so that short documents
compress well and can still be read one at a time. A folder holds ``dictionary``, the files and
``manifest`` (Parquet: one row per file). A file consists of

* the compressed documents, one after the other;
* the index, little-endian 64-bit integers: all document ids, then where each document's frame
  ends, then all token counts;
* a trailer (:data:`TRAILER`): magic, bytes per token id, number of documents, start of the index
  and SHA-256 of the dictionary.

Tasks give their files names of their own, and only the manifest says which ones count: a task
that was lost and run again leaves a file that nobody reads.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
import uuid
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package

TRAILER = "<8sBQQ32s"
MAGIC = b"TOKENS01"
DICTIONARY_BYTES = 112_640
#: The dictionary is trained on about this many texts of at most ``DICTIONARY_TEXT`` characters.
DICTIONARY_TEXTS = 3_000
DICTIONARY_TEXT = 20_000
NO_ID = -(1 << 63)
KNOWN_WORDS = 900_000
READ_BYTES = 8 << 20
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Pieces that byte-level tokenizers encode alone: words, with the space before them, and white space.
PIECE = re.compile(rf" ?[^\W\d_]+(?!['\w])| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
JOINED = 1_000


class Encoder:
    """Turns texts into serialized token ids, each text followed by the end id.

    Byte-level tokenizers cut a text into words before anything else. So the ids of a text are those
    of its pieces in a row, and every distinct piece is encoded once; for tokenizers of other kinds
    whole texts are encoded.
    """

    def __init__(self, path: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # a text cannot hold control ids
        self.dtype = np.dtype("<u2" if max(self.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        self.end = np.array([end_id], self.dtype).tobytes()
        parts = json.loads(self.tokenizer.to_str())
        before = parts.get("pre_tokenizer") or {}
        self.by_word = (parts.get("normalizer") is None and before.get("type") == "ByteLevel"
                        and not before.get("add_prefix_space") and before.get("use_regex", True))
        self.known: dict[str, bytes] = {}
        lines = self.tokenizer.encode("a\n b", add_special_tokens=False).ids
        self.newline = lines[1] if len(lines) == 3 else None

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.dtype).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces; words go through the tokenizer in long lines, which is faster."""
        words = [p for p in pieces if p[0] == " " and not p[1:2].isspace() and len(p) > 1]
        if self.newline is None:
            words = []
        for k in range(0, len(words), JOINED):
            some = words[k:k + JOINED]
            ids = np.array(self.tokenizer.encode_batch_fast(["\n".join(some)], add_special_tokens=False)[0].ids, self.dtype)
            data, width = ids.tobytes(), self.dtype.itemsize
            cuts = [-width, *(np.flatnonzero(ids == self.newline) * width).tolist(), len(data)]
            self.known.update(zip(some, [data[a + width:b] for a, b in zip(cuts, cuts[1:])], strict=True))
        others = list(pieces.difference(words))
        self.known.update(zip(others, self._encode(others)))

    def __call__(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return [ids + self.end for ids in self._encode(texts)]
        out = []
        for text in texts:
            pieces = PIECE.findall(text)
            try:
                out.append(b"".join(map(self.known.__getitem__, pieces)) + self.end)
            except KeyError:
                out.append(pieces)
        late = [x for x in out if isinstance(x, list)]
        if new := set().union(*late).difference(self.known):
            if len(self.known) > KNOWN_WORDS:
                self.known.clear()
                new = set().union(*late)
            self._learn(new)
        return [x if isinstance(x, bytes) else b"".join(map(self.known.__getitem__, x)) + self.end for x in out]


@cache
def encoder(path: str, end_id: int) -> Encoder:
    """One encoder per Python worker."""
    return Encoder(path, end_id)


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder given as a path or as an address such as ``s3://...``."""
    return pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)


def train_dictionary(docs: DataFrame, text_col: str, tokenizer: str, end_id: int) -> bytes:
    """A compression dictionary from a bounded sample of short texts; it changes sizes, never ids."""
    texts = docs.where(F.length(text_col).between(1, DICTIONARY_TEXT)).select(F.col(text_col).alias("text"))
    step = max(1, docs.count() // DICTIONARY_TEXTS)

    def encode(batches):
        for batch in batches:
            yield pa.record_batch([pa.array(encoder(tokenizer, end_id)(batch.column(0).to_pylist()), pa.binary())], names=["ids"])
    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(step)) == 0).limit(2 * DICTIONARY_TEXTS)
    samples = [bytes(r.ids) for r in chosen.mapInArrow(encode, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few texts: they are the dictionary themselves
        return b"".join(samples)[-DICTIONARY_BYTES:]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts and write them to ``folder``, which must not exist yet.

    Null and empty texts have the end id only. Rows that repeat an id are all kept, in the order of
    their texts; a null id comes first. Further columns are ignored. ``tokenizer`` is the path of a
    file of the ``tokenizers`` library that every worker can read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    dictionary = train_dictionary(docs, text_col, tokenizer, end_id)
    system, inner = file_system(folder)
    system.create_dir(inner, recursive=True)
    with system.open_output_stream(f"{inner}/dictionary") as out:
        out.write(dictionary)

    def write(batches):
        system, inner = file_system(folder)
        compress = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        encode, ids, ends, counts, at = encoder(tokenizer, end_id), [], [], [], 0
        name = f"{uuid.uuid4().hex}.tokens"
        out = None
        for batch in batches:
            out = out or system.open_output_stream(f"{inner}/{name}")
            ids += batch.column("id").to_pylist()
            for tokens in encode(batch.column("text").to_pylist()):
                frame = compress(tokens)
                out.write(frame)
                at += len(frame)
                ends.append(at)
                counts.append(len(tokens) // encode.dtype.itemsize)
        if out is None:
            return
        out.write(np.array([ids, ends, counts], "<i8").tobytes())
        out.write(struct.pack(TRAILER, MAGIC, encode.dtype.itemsize, len(ids), at, hashlib.sha256(dictionary).digest()))
        out.close()
        yield pa.RecordBatch.from_pylist([{"file": name, "first_id": ids[0], "documents": len(ids), "tokens": sum(counts)}])

    rows = docs.select(F.coalesce(id_col, F.lit(NO_ID)).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    (rows.repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(write, "file string, first_id long, documents long, tokens long").write.parquet(f"{folder}/manifest"))


class TokenFile:
    """A token file opened for reading: any document's ids are one seek away."""

    def __init__(self, folder: str, name: str, dictionary: bytes):
        system, inner = file_system(folder)
        self.file = system.open_input_file(f"{inner}/{name}")
        size = self.file.size()
        trailer = struct.calcsize(TRAILER)
        magic, width, n, index, digest = struct.unpack(TRAILER, self.file.read_at(trailer, size - trailer))
        if magic != MAGIC or digest != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{name} is no token file of this dictionary")
        self.dtype = np.dtype(f"<u{width}")
        self.doc_ids, self.ends, self.counts = np.frombuffer(self.file.read_at(24 * n, index), "<i8").reshape(3, n)
        self.decompress = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress

    def __len__(self) -> int:
        return len(self.doc_ids)

    def documents(self, first: int, last: int) -> list[np.ndarray]:
        """Token ids of the documents at places ``first`` to ``last - 1``, from one read."""
        begin = int(self.ends[first - 1]) if first else 0
        data = memoryview(self.file.read_at(int(self.ends[last - 1]) - begin, begin))
        cuts = [0, *(self.ends[first:last] - begin).tolist()]
        return [np.frombuffer(self.decompress(data[a:b]), self.dtype) for a, b in zip(cuts, cuts[1:])]


def read_dictionary(folder: str) -> bytes:
    """The compression dictionary that all files of a folder share."""
    system, inner = file_system(folder)
    with system.open_input_stream(f"{inner}/dictionary") as file:
        return file.read()


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder: ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    ship_package(spark)
    dictionary = read_dictionary(folder)
    files, start = [], 0
    for row in spark.read.parquet(f"{folder}/manifest").orderBy("first_id").collect():  # one small row per file
        files.append((row.file, start))
        start += row.tokens

    def read(batches):
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns)):
                file = TokenFile(folder, name, dictionary)
                starts = start + np.cumsum(file.counts) - file.counts
                first = 0
                while first < len(file):
                    tokens = int(starts[first]) + READ_BYTES // 4
                    last = max(first + 1, int(np.searchsorted(starts, tokens)))
                    ids = [x.astype("<u4").tobytes() for x in file.documents(first, last)]
                    yield pa.record_batch([pa.array(x) for x in (file.doc_ids[first:last], starts[first:last], file.counts[first:last])]
                                          + [pa.array(ids, pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])
                    first = last
    listed = spark.createDataFrame(files, "file string, start long").repartition(max(1, len(files)))
    return (listed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))))
