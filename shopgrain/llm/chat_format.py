"""Render conversations for training, with a mask of the text to learn, and read them back."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .template_compiler import compile_template

#: ``<turn>role``, a line break, the text, ``</turn>`` and a line break; assistant texts are learnt.
TEMPLATE = ("{% for turn in turns %}<turn>{{ turn.role | escape_line }}\n"
            "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
            "{% else %}{{ turn.text | escape }}{% endif %}</turn>\n{% endfor %}")
ESCAPES = {"\\": "\\\\", "<turn>": "\\b", "</turn>": "\\e"}
CONTROL = re.compile(r"\\|</?turn>")
TURN = re.compile(r"<turn>(.*?)\n(.*?)</turn>\n", re.S)
MEANING = {"\\": "\\", "b": "<turn>", "e": "</turn>", "n": "\n"}
#: A conversation's output is cut, between turns, into parts of about this many characters.
PART_CHARS = 1 << 20
BATCH_ROWS, BATCH_CHARS = 2000, 8 << 20


def escape(text: str) -> str:
    """Replace the template's own marks in a text; undone by :func:`unescape`."""
    return CONTROL.sub(lambda m: ESCAPES[m[0]], text)


def escape_line(text: str) -> str:
    """As :func:`escape`, and keep the text on one line."""
    return escape(text).replace("\n", "\\n")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: MEANING[m[1]], text, flags=re.S)


FILTERS = {"escape": escape, "escape_line": escape_line}


def _rows(batches, *names) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(n).to_pylist() for n in names))


def _batches(rows: Iterator[dict], schema: pa.Schema, text: str | None = None) -> Iterator[pa.RecordBatch]:
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[text]) if text else 0
        if len(held) >= BATCH_ROWS or chars >= BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(held, schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema=schema)


SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
PARTS = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("formatted", pa.string()), ("learn", pa.list_(SPAN))])


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Render each conversation: ``conv_id``, ``part``, ``formatted`` and ``learn``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; further columns are ignored. ``learn``
    lists the spans (code points of the part) that a model should learn to produce. A conversation
    is one row, or several parts between turns if it is very long. Its turns stream past in order
    of ``turn``, then role and text, so its length does not matter; null roles and texts count as
    empty, rows without a conversation id form one conversation of their own, and repeated rows
    stay. The parts of a conversation are in one partition and in order.
    """
    ship_package(turns.sparkSession)

    def work(batches):
        render = compile_template(template, FILTERS)

        def parts():
            rows = _rows(batches, "conv_id", "role", "text")
            for conv, group in groupby(rows, key=lambda r: r[0]):
                pieces, spans, size, part = [], [], 0, 0
                for text, learn in render(turns=({"role": r or "", "text": t or ""} for _, r, t in group)):
                    if text is None:
                        if size >= PART_CHARS:
                            yield {"conv_id": conv, "part": part, "formatted": "".join(pieces), "learn": spans}
                            pieces, spans, size, part = [], [], 0, part + 1
                        continue
                    if learn and text:
                        spans.append({"start": size, "end": size + len(text)})
                    pieces.append(text)
                    size += len(text)
                if size or not part:
                    yield {"conv_id": conv, "part": part, "formatted": "".join(pieces), "learn": spans}
        return _batches(parts(), PARTS, "formatted")
    return (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
            .mapInArrow(work, "conv_id long, part int, formatted string, learn array<struct<start:int,end:int>>"))


DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn, parsed from text that :data:`TEMPLATE` rendered."""
    for m in TURN.finditer(formatted):
        yield unescape(m[1]), unescape(m[2])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read rendered conversations back and describe each, to compare it with its source.

    Takes the result of :func:`format_conversations` as it is (parts in order). ``turns_sha256`` is
    over role, line break, text, line break of each turn; ``loss_sha256`` over the text to learn.
    """
    def work(batches):
        def described():
            rows = _rows(batches, "conv_id", "formatted", "learn")
            for conv, group in groupby(rows, key=lambda r: r[0]):
                turns, loss, n, learnt, chars = sha256(), sha256(), 0, 0, 0
                for _, text, spans in group:
                    chars += len(text)
                    for role, said in read_turns(text):
                        n += 1
                        turns.update(f"{role}\n{said}\n".encode())
                    for span in spans:
                        said = unescape(text[span["start"]:span["end"]])
                        learnt += len(said)
                        loss.update(said.encode())
                yield {"conv_id": conv, "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": learnt,
                       "loss_sha256": loss.hexdigest(), "formatted_chars": chars}
        return _batches(described(), DIGESTS)
    return formatted.mapInArrow(work, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")
