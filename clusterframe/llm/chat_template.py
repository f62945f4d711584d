"""A small sandboxed template language for conversations, compiled to Python closures.

Text stands for itself; ``{{ value }}`` inserts a value.  Blocks are
``{% for name in value %}``, ``{% if value %}`` with ``{% elif value %}`` and
``{% else %}``, and ``{% generation %}``, whose output is what a model learns to
produce; all end with ``{% end %}``.  A value is a 'string', a name, a field of it
(``turn.role``), ``not``, ``==``, ``!=``, ``and``, ``or``, ``+`` (joins strings) or
parentheses, and may pass through filters: ``value | escape``.

Templates reach only the dictionaries, lists and filters that they are given.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

_TAGS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKENS = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*')|(==|!=|[|+.()])|([A-Za-z_]\w*))")
_ESCAPES = {"n": "\n", "t": "\t"}
_UNKNOWN = object()


class TemplateError(ValueError):
    """The template is not well formed, or uses a name or filter that it was not given."""


@dataclass
class Node:
    """Part of a syntax tree: its kind, the parts below it and what else it needs."""

    kind: str
    parts: list[Node] = field(default_factory=list)
    value: Any = None


class _Expression:
    """Reads one expression; looser operators first."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        source = source.strip()
        while at < len(source):
            match = _TOKENS.match(source, at)
            if not match:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append(next(x for x in match.groups() if x))
            at = match.end()
        self.tokens.append("")

    def read(self) -> Node:
        node = self._chain(0)
        if self.tokens[0]:
            raise TemplateError(f"unexpected {self.tokens[0]!r}")
        return node

    def _chain(self, level: int) -> Node:
        levels = (("or",), ("and",), ("==", "!="), ("+",))
        if level == len(levels):
            return self._single()
        node = self._chain(level + 1)
        while self.tokens[0] in levels[level]:
            node = Node(self.tokens.pop(0), [node, self._chain(level + 1)])
        return node

    def _single(self) -> Node:
        token = self.tokens.pop(0)
        if token == "not":
            return Node("not", [self._single()])
        if token == "(":
            node = self._chain(0)
            self._expect(")")
        elif token[:1] == "'":
            node = Node("constant", value=re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), token[1:-1], flags=re.S))
        elif token.isidentifier():
            node = Node("name", value=token)
        else:
            raise TemplateError(f"a value is missing before {token!r}")
        while self.tokens[0] in (".", "|"):
            kind = "field" if self.tokens.pop(0) == "." else "filter"
            if not self.tokens[0].isidentifier():
                raise TemplateError(f"a name is missing before {self.tokens[0]!r}")
            node = Node(kind, [node], self.tokens.pop(0))
        return node

    def _expect(self, token: str) -> None:
        if self.tokens.pop(0) != token:
            raise TemplateError(f"{token!r} is missing")


def parse(source: str) -> Node:
    """Syntax tree of a template."""
    top = Node("block")
    open_nodes: list[Node] = []
    bodies, at = [top], 0
    for tag in _TAGS.finditer(source):
        bodies[-1].parts.append(Node("constant", value=source[at : tag.start()]))
        at = tag.end()
        if tag[1] is not None:
            bodies[-1].parts.append(_Expression(tag[1]).read())
            continue
        word, _, rest = tag[2].strip().partition(" ")
        if word in ("elif", "else", "end"):
            if not open_nodes or word != "end" and open_nodes[-1].kind != "if":
                raise TemplateError(f"{word!r} has no block")
            bodies.pop()
            if word == "end":
                open_nodes.pop()
                continue
            node = open_nodes[-1]
            body = Node("block")
            if word == "elif":
                inner = Node("if", [_Expression(rest).read(), body])
                node.parts.append(Node("block", [inner]))
                open_nodes[-1] = inner
            else:
                node.parts.append(body)
            bodies.append(body)
            continue
        body = Node("block")
        if word == "if":
            node = Node("if", [_Expression(rest).read(), body])
        elif word == "for" and (match := re.fullmatch(r"(\w+) in (.+)", rest.strip(), re.S)):
            node = Node("for", [_Expression(match[2]).read(), body], match[1])
        elif word == "generation" and not rest:
            node = Node("generation", [body])
        else:
            raise TemplateError(f"unknown block {tag[2].strip()!r}")
        bodies[-1].parts.append(node)
        open_nodes.append(node)
        bodies.append(body)
    if open_nodes:
        raise TemplateError(f"{open_nodes[-1].kind!r} has no end")
    top.parts.append(Node("constant", value=source[at:]))
    return top


_OPERATORS: dict[str, Callable[[Any, Any], Any]] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: _text(a) + _text(b),
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
}


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def fold(node: Node, filters: Mapping[str, Callable[[str], str]]) -> Node:
    """The same tree with constant values computed, dead branches gone and neighbouring text joined."""
    parts = [fold(p, filters) for p in node.parts]
    constant = parts and all(p.kind == "constant" for p in parts)
    if node.kind in _OPERATORS and constant:
        return Node("constant", value=_OPERATORS[node.kind](*(p.value for p in parts)))
    if node.kind == "not" and constant:
        return Node("constant", value=not parts[0].value)
    if node.kind == "filter":
        if node.value not in filters:
            raise TemplateError(f"unknown filter {node.value!r}")
        if constant:
            return Node("constant", value=filters[node.value](_text(parts[0].value)))
    if node.kind == "if" and parts[0].kind == "constant":
        return parts[1] if parts[0].value else parts[2] if len(parts) > 2 else Node("block")
    if node.kind == "block":
        joined: list[Node] = []
        for part in [x for p in parts for x in (p.parts if p.kind == "block" else [p])]:
            if part.kind == "constant" and joined and joined[-1].kind == "constant":
                joined[-1] = Node("constant", value=_text(joined[-1].value) + _text(part.value))
            elif part.kind != "constant" or _text(part.value):
                joined.append(part)
        parts = joined
    return Node(node.kind, parts, node.value)


def _value(node: Node, filters: Mapping[str, Callable[[str], str]]) -> Callable[[dict], Any]:
    """A closure that computes an expression from the names in scope."""
    below = [_value(p, filters) for p in node.parts]
    if node.kind == "constant":
        return lambda scope: node.value
    if node.kind == "name":

        def name(scope: dict) -> Any:
            found = scope.get(node.value, _UNKNOWN)
            if found is _UNKNOWN:
                raise TemplateError(f"unknown name {node.value!r}")
            return found

        return name
    if node.kind == "field":

        def item(scope: dict) -> Any:
            held = below[0](scope)
            if not isinstance(held, Mapping) or node.value not in held:
                raise TemplateError(f"no field {node.value!r}")
            return held[node.value]

        return item
    if node.kind == "not":
        return lambda scope: not below[0](scope)
    if node.kind == "filter":
        change = filters[node.value]
        return lambda scope: change(_text(below[0](scope)))
    if node.kind == "and":
        return lambda scope: below[0](scope) and below[1](scope)
    if node.kind == "or":
        return lambda scope: below[0](scope) or below[1](scope)
    operator = _OPERATORS[node.kind]
    return lambda scope: operator(below[0](scope), below[1](scope))


_Writer = Callable[[dict, "Output"], None]


class Output:
    """Rendered text in parts, and the spans of it that a model learns to produce."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def _writer(node: Node, filters: Mapping[str, Callable[[str], str]]) -> _Writer:
    """A closure that renders a statement."""
    if node.kind == "block":
        writers = [_writer(p, filters) for p in node.parts]

        def block(scope: dict, out: Output) -> None:
            for write in writers:
                write(scope, out)

        return block
    if node.kind == "constant":
        text = _text(node.value)
        return lambda scope, out: out.write(text)
    if node.kind == "if":
        test, *branches = _value(node.parts[0], filters), *(_writer(p, filters) for p in node.parts[1:])

        def choose(scope: dict, out: Output) -> None:
            if test(scope):
                branches[0](scope, out)
            elif len(branches) > 1:
                branches[1](scope, out)

        return choose
    if node.kind == "for":
        items, body = _value(node.parts[0], filters), _writer(node.parts[1], filters)

        def repeat(scope: dict, out: Output) -> None:
            for item in items(scope):
                body({**scope, node.value: item}, out)

        return repeat
    if node.kind == "generation":
        inner = _writer(node.parts[0], filters)

        def generation(scope: dict, out: Output) -> None:
            start = out.length
            inner(scope, out)
            out.spans.append((start, out.length))

        return generation
    value = _value(node, filters)
    return lambda scope, out: out.write(_text(value(scope)))


def compile_template(
    source: str, filters: Mapping[str, Callable[[str], str]] | None = None
) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function from the names a template uses to its text and the generated spans, in code points."""
    filters = filters or {}
    write = _writer(fold(parse(source), filters), filters)

    def render(scope: dict) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        write(scope, out)
        return "".join(out.parts), out.spans

    return render
