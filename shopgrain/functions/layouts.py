"""Fixed text layouts: training examples, evaluation prompts, chat prompts, requests, JSONL."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Persona written into every training example.
DEFAULT_SYSTEM = ("You turn single product reviews into short working notes. "
                  "Say what was observed and who should act on it.")
# Persona of the chat assistant.
CHAT_SYSTEM = "You analyse online retail businesses."
# Model and sampling settings of every call to the chat model.
REQUEST_SETTINGS = {"model": "chat-model", "temperature": 0.3, "max_tokens": 512, "top_p": 0.9, "num_ctx": 2048}
# Label of the retrieved-context block in chat prompts.
CONTEXT_HEADER = "[Context — retrieved from knowledge base]:"

PLACEHOLDERS = ("[Context]", "[Category]")
_PLACEHOLDER_RE = re.compile(r"(\[Context\]|\[Category\])")
_TOKEN_PATTERN = r"(?s)\[Context\]|\[Category\]|(?:(?!\[Context\]|\[Category\]).)+"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def format_example(system, instruction, response) -> Column:
    """Training layout: System, Instruction and Response sections."""
    sys_col = system if isinstance(system, Column) else F.lit(system)
    return F.concat(F.lit("### System:\n"), sys_col, F.lit("\n\n### Instruction:\n"), _c(instruction),
                    F.lit("\n\n### Response:\n"), _c(response))


def format_eval_prompt(prompt) -> Column:
    """Evaluation layout: the instruction section and an open response section."""
    return F.concat(F.lit("### Instruction:\n"), _c(prompt), F.lit("\n\n### Response:\n"))


def build_chat_prompt(query, context, system: str = CHAT_SYSTEM,
                      header: str = CONTEXT_HEADER) -> Column:
    """Chat layout, with a labelled context block only when the context is non-empty."""
    q, ctx = _c(query), F.coalesce(_c(context), F.lit(""))
    plain = F.concat(F.lit(f"<|system|>{system}\n<|user|>"), q, F.lit("\n<|assistant|>"))
    with_ctx = F.concat(F.lit(f"<|system|>{system}\n<|user|>"), q, F.lit(f"\n\n{header}\n"), ctx,
                        F.lit("\n\n<|assistant|>"))
    return F.when(ctx == F.lit(""), plain).otherwise(with_ctx)


def build_request(prompt, model: str = "chat-model", temperature: float = 0.3,
                  max_tokens: int = 512, top_p: float = 0.9, num_ctx: int = 2048) -> Column:
    """JSON request body for the model server; sampling settings nested under ``options``."""
    options = F.struct(F.lit(float(temperature)).alias("temperature"), F.lit(float(top_p)).alias("top_p"),
                       F.lit(int(num_ctx)).alias("num_ctx"), F.lit(int(max_tokens)).alias("num_predict"))
    body = F.struct(F.lit(model).alias("model"), _c(prompt).alias("prompt"),
                    F.lit(False).alias("stream"), options.alias("options"))
    return F.to_json(body)


def to_jsonl(text) -> Column:
    """Single-line JSON object with the one key ``text`` (null text becomes '')."""
    return F.to_json(F.struct(F.coalesce(_c(text), F.lit("")).alias("text")))


def template_pieces(template: str) -> list[str]:
    """A template cut into placeholders and the texts between them."""
    return [piece for piece in _PLACEHOLDER_RE.split(template) if piece]


def compile_template(template: str, context, category) -> Column:
    """A literal template as one ``concat``: placeholders are replaced in a single pass."""
    parts = []
    for piece in template_pieces(template):
        if piece == "[Context]":
            parts.append(_c(context))
        elif piece == "[Category]":
            parts.append(_c(category))
        else:
            parts.append(F.lit(piece))
    return F.concat(*parts) if parts else F.lit("")


def fill_instruction(template, context, category) -> Column:
    """Replace '[Context]' and '[Category]' in a template column in one left-to-right pass.

    The template is cut into placeholder and literal tokens; only placeholder tokens are
    replaced, so placeholders inside the review or the category stay literal.
    """
    return fill_pieces(F.regexp_extract_all(_c(template), F.lit(_TOKEN_PATTERN), 0), context, category)


def fill_pieces(pieces, context, category) -> Column:
    """The text of an array of template pieces (see :func:`template_pieces`) with its placeholders replaced."""
    ctx, cat = _c(context), _c(category)
    replaced = F.transform(_c(pieces), lambda t: F.when(t == F.lit("[Context]"), ctx)
                           .when(t == F.lit("[Category]"), cat).otherwise(t))
    return F.array_join(replaced, "")
