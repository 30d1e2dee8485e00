"""A small sandboxed template language, compiled to Python closures.

``{{ expression }}`` prints, ``{% for x in y %}``, ``{% if a %} {% else %} {% endif %}`` control, and
``{% generation %} ... {% endgeneration %}`` marks text that a model should learn to produce.
Expressions know strings, names, fields (``turn.role``), ``==``, ``!=``, ``not``, ``and``, ``or``, ``~``
(join) and filters (``turn.text | escape``). There are no calls, no indexing and no access to Python
attributes, so a template can read its inputs and nothing else.

A template is parsed to a syntax tree of tuples, constant parts are folded, and each remaining node
becomes a closure. Rendering is lazy: a loop pulls one item at a time and yields pieces of text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping

#: Yielded after each pass of a loop: a place where the output may be cut.
PASS_END = (None, False)

TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
TOKEN = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|([A-Za-z_]\w*)|(==|!=|[~|.()]))")
ESCAPED = {"n": "\n", "t": "\t"}


class TemplateError(ValueError):
    """The template is not part of the language."""


class _Expression:
    """Recursive-descent parser of one expression."""

    def __init__(self, source: str):
        self.tokens, at, source = [], 0, source.rstrip()
        while at < len(source):
            m = TOKEN.match(source, at)
            if not m:
                raise TemplateError(f"unexpected {source[at:at + 10]!r}")
            self.tokens.append(m.groups())
            at = m.end()

    def take(self, *wanted: str) -> str | None:
        if self.tokens and (self.tokens[0][1] or self.tokens[0][2]) in wanted:
            return next(x for x in self.tokens.pop(0) if x is not None)
        return None

    def name(self) -> str:
        if not self.tokens or not self.tokens[0][1]:
            raise TemplateError("a name is missing")
        return self.tokens.pop(0)[1]

    def whole(self):
        node = self.either()
        if self.tokens:
            raise TemplateError("text after the end of an expression")
        return node

    def either(self):
        node = self.both()
        while self.take("or"):
            node = ("or", node, self.both())
        return node

    def both(self):
        node = self.negated()
        while self.take("and"):
            node = ("and", node, self.negated())
        return node

    def negated(self):
        return ("not", self.negated()) if self.take("not") else self.compared()

    def compared(self):
        node = self.joined()
        while sign := self.take("==", "!="):
            node = (sign, node, self.joined())
        return node

    def joined(self):
        node = self.filtered()
        while self.take("~"):
            node = ("~", node, self.filtered())
        return node

    def filtered(self):
        node = self.atom()
        while self.take("|"):
            node = ("filter", self.name(), node)
        return node

    def atom(self):
        if self.take("("):
            node = self.either()
            if not self.take(")"):
                raise TemplateError("a bracket is not closed")
            return node
        if self.tokens and self.tokens[0][0] is not None:
            text = self.tokens.pop(0)[0][1:-1]
            return ("text", re.sub(r"\\(.)", lambda m: ESCAPED.get(m[1], m[1]), text, flags=re.S))
        node = ("name", self.name())
        while self.take("."):
            node = ("field", node, self.name())
        return node


def parse(source: str) -> tuple:
    """The syntax tree of a template: nested tuples that begin with their kind."""
    stack, at = [("block", [])], 0

    def close(*kinds):
        if stack[-1][0] not in kinds:
            raise TemplateError("a block ends that did not begin")
        return stack.pop()
    for m in TAG.finditer(source):
        if m.start() > at:
            stack[-1][-1].append(("text", source[at:m.start()]))
        at = m.end()
        if m[1] is not None:
            stack[-1][-1].append(_Expression(m[1]).whole())
            continue
        word, _, rest = m[2].strip().partition(" ")
        if word == "for":
            inner = _Expression(rest)
            item = inner.name()
            if not inner.take("in"):
                raise TemplateError("a loop needs 'in'")
            stack.append(("for", item, inner.whole(), []))
        elif word == "if":
            stack.append(("if", _Expression(rest).whole(), []))
        elif word == "else":
            _, test, then = close("if")
            stack.append(("else", test, ("block", then), []))
        elif word == "generation":
            stack.append(("generation", []))
        elif word == "endif":
            node = close("if", "else")
            then, other = (("block", node[2]), ("block", [])) if node[0] == "if" else (node[2], ("block", node[3]))
            stack[-1][-1].append(("if", node[1], then, other))
        elif word == "endfor":
            _, item, items, body = close("for")
            stack[-1][-1].append(("for", item, items, ("block", body)))
        elif word == "endgeneration":
            _, body = close("generation")
            stack[-1][-1].append(("generation", ("block", body)))
        else:
            raise TemplateError(f"unknown statement {word!r}")
    if len(stack) > 1:
        raise TemplateError("a block is not closed")
    if at < len(source):
        stack[0][1].append(("text", source[at:]))
    return stack[0]


def fold(node: tuple, filters: Mapping[str, Callable[[str], str]]) -> tuple:
    """Work out all that does not depend on the inputs."""
    kind = node[0]
    if kind == "block":
        out: list[tuple] = []
        for child in (fold(c, filters) for c in node[1]):
            for part in child[1] if child[0] == "block" else [child]:
                if part[0] == "text" and out and out[-1][0] == "text":
                    out[-1] = ("text", out[-1][1] + part[1])
                elif part != ("text", ""):
                    out.append(part)
        return ("block", out)
    if kind in ("text", "name"):
        return node
    if kind == "filter" and node[1] not in filters:
        raise TemplateError(f"unknown filter {node[1]!r}")
    node = tuple(fold(x, filters) if isinstance(x, tuple) else x for x in node)
    parts = [x for x in node[1:] if isinstance(x, tuple)]
    if kind == "if" and parts[0][0] in ("text", "truth"):
        return parts[1] if parts[0][1] else parts[2]
    if kind in OPERATORS and all(p[0] in ("text", "truth") for p in parts):
        value = OPERATORS[kind](*(p[1] for p in parts))
        return ("text" if isinstance(value, str) else "truth", value)
    if kind == "filter" and parts[0][0] == "text":
        return ("text", filters[node[1]](parts[0][1]))
    return node


OPERATORS = {"==": lambda a, b: a == b, "!=": lambda a, b: a != b, "~": lambda a, b: f"{a}{b}",
             "not": lambda a: not a, "and": lambda a, b: a and b, "or": lambda a, b: a or b}


def _value(node: tuple, filters) -> Callable[[dict], object]:
    kind = node[0]
    if kind in ("text", "truth"):
        return lambda scope: node[1]
    if kind == "name":
        return lambda scope: scope[node[1]]
    if kind == "field":
        inner = _value(node[1], filters)
        return lambda scope: inner(scope)[node[2]]
    if kind == "filter":
        inner, change = _value(node[2], filters), filters[node[1]]
        return lambda scope: change(inner(scope))
    act, parts = OPERATORS[kind], [_value(x, filters) for x in node[1:]]
    return lambda scope: act(*(p(scope) for p in parts))


def _renderer(node: tuple, filters) -> Callable[[dict, bool], Iterator[tuple[str | None, bool]]]:
    kind = node[0]
    if kind == "block":
        parts = [_renderer(x, filters) for x in node[1]]

        def block(scope, learn):
            for part in parts:
                yield from part(scope, learn)
        return block
    if kind == "generation":
        inner = _renderer(node[1], filters)
        return lambda scope, learn: inner(scope, True)
    if kind == "if":
        test, then, other = _value(node[1], filters), _renderer(node[2], filters), _renderer(node[3], filters)
        return lambda scope, learn: (then if test(scope) else other)(scope, learn)
    if kind == "for":
        items, body = _value(node[2], filters), _renderer(node[3], filters)

        def loop(scope, learn):
            for item in items(scope):
                yield from body({**scope, node[1]: item}, learn)
                yield PASS_END
        return loop
    value = _value(node, filters)

    def show(scope, learn):
        yield str(value(scope)), learn
    return show


def compile_template(source: str, filters: Mapping[str, Callable[[str], str]] | None = None):
    """A function of the template's inputs that yields pieces of text and whether to learn them."""
    filters = filters or {}
    render = _renderer(fold(parse(source), filters), filters)
    return lambda **inputs: render(inputs, False)
