"""Compiler of a small, sandboxed template language for chat formats.

A template holds text, ``{{ expression }}`` outputs and the blocks ``{% for x in list %}``,
``{% if c %} {% elif c %} {% else %}``, ``{% set x = e %}`` and ``{% generation %}``, which
marks what a model is to learn.  Expressions have names, ``x.key`` and ``x['key']``, string and
integer literals, ``+``, ``==``, ``!=``, ``and``, ``or``, ``not``, brackets and the filters
``| escape``, ``| trim``, ``| upper`` and ``| lower``.  They reach only mappings and the values
given to the template: no attributes, calls or imports.

``compile_template`` parses the text into a syntax tree, folds what is constant and turns the
rest into nested Python functions.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

_PIECE = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_TOKEN = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|(\d+)|([A-Za-z_]\w*)|(==|!=|[|+.()\[\]]))""")
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}


class TemplateError(ValueError):
    """The template's text is not in the language."""


def escaper(controls: list[str]) -> tuple[Callable[[str], str], Callable[[str], str]]:
    """Functions that break up control strings in a text, and restore it.

    A backslash goes behind the first character of every control string, and backslashes are
    doubled; so the escaped text holds no control string, and nothing is lost.
    """
    if any(len(c) < 2 or "\\" in c for c in controls):
        raise TemplateError("control strings need two characters and no backslash")
    starts = re.compile(r"\\|" + f"(?=(?:{'|'.join(map(re.escape, controls))}))." if controls else r"\\", re.DOTALL)
    back = re.compile(r"\\(\\?)")
    return lambda s: starts.sub(lambda m: m[0] + "\\", s), lambda s: back.sub(r"\1", s)


@dataclass
class Node:
    """Syntax tree node: ``kind`` with its ``value`` and ``parts``."""

    kind: str
    value: object = None
    parts: list = field(default_factory=list)


class _Expression:
    """Recursive-descent parser of one expression."""

    def __init__(self, text: str):
        self.tokens: list[tuple[str, object]] = []
        at, text = 0, text.rstrip()
        while at < len(text):
            m = _TOKEN.match(text, at)
            if not m:
                raise TemplateError(f"cannot read {text[at:]!r}")
            at = m.end()
            if m[1]:
                self.tokens.append(("const", re.sub(r"\\(.)", lambda e: _ESCAPES.get(e[1], e[1]), m[1][1:-1])))
            elif m[2]:
                self.tokens.append(("const", int(m[2])))
            else:
                self.tokens.append(("name", m[3]) if m[3] else ("sign", m[4]))
        self.at = 0

    def take(self, *values: str) -> str | None:
        if self.at < len(self.tokens) and self.tokens[self.at][0] != "const" and self.tokens[self.at][1] in values:
            self.at += 1
            return self.tokens[self.at - 1][1]
        return None

    def need(self, value: str) -> None:
        if not self.take(value):
            raise TemplateError(f"{value!r} expected")

    def whole(self) -> Node:
        node = self.either()
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r}")
        return node

    def either(self) -> Node:
        node = self.both()
        while self.take("or"):
            node = Node("or", parts=[node, self.both()])
        return node

    def both(self) -> Node:
        node = self.negated()
        while self.take("and"):
            node = Node("and", parts=[node, self.negated()])
        return node

    def negated(self) -> Node:
        if self.take("not"):
            return Node("not", parts=[self.negated()])
        node = self.added()
        while sign := self.take("==", "!="):
            node = Node(sign, parts=[node, self.added()])
        return node

    def added(self) -> Node:
        node = self.filtered()
        while self.take("+"):
            node = Node("+", parts=[node, self.filtered()])
        return node

    def filtered(self) -> Node:
        node = self.single()
        while self.take("|"):
            kind, name = self.next()
            if kind != "name":
                raise TemplateError("a filter's name expected")
            node = Node("filter", name, [node])
        return node

    def next(self) -> tuple[str, object]:
        if self.at >= len(self.tokens):
            raise TemplateError("the expression breaks off")
        self.at += 1
        return self.tokens[self.at - 1]

    def single(self) -> Node:
        kind, value = self.next()
        if (kind, value) == ("sign", "("):
            node = self.either()
            self.need(")")
        elif kind == "sign" or value in ("and", "or", "not"):
            raise TemplateError(f"unexpected {value!r}")
        else:
            node = Node(kind, value)
        while sign := self.take(".", "["):
            if sign == ".":
                kind, value = self.next()
                if kind != "name":
                    raise TemplateError("a key expected")
                node = Node("item", parts=[node, Node("const", value)])
            else:
                node = Node("item", parts=[node, self.either()])
                self.need("]")
        return node


def parse(template: str) -> Node:
    """Syntax tree of a template."""
    root = Node("block")
    open_blocks: list[tuple[str, Node]] = [("", root)]
    at = 0
    for m in [*_PIECE.finditer(template), None]:
        here = open_blocks[-1][1].parts
        if text := template[at : m.start() if m else len(template)]:
            here.append(Node("const", text))
        if not m:
            break
        at = m.end()
        if m[1] is not None:
            here.append(_Expression(m[1]).whole())
            continue
        word, _, rest = m[2].strip().partition(" ")
        if word == "for":
            found = re.fullmatch(r"\s*(\w+)\s+in\s+(.+)", rest, re.DOTALL)
            if not found:
                raise TemplateError(f"cannot read for {rest!r}")
            here.append(Node("for", found[1], [_Expression(found[2]).whole(), body := Node("block")]))
            open_blocks.append(("endfor", body))
        elif word == "set":
            name, equals, value = rest.partition("=")
            if not equals or not name.strip().isidentifier():
                raise TemplateError(f"cannot read set {rest!r}")
            here.append(Node("set", name.strip(), [_Expression(value).whole()]))
        elif word == "generation":
            here.append(Node("generation", parts=[body := Node("block")]))
            open_blocks.append(("endgeneration", body))
        elif word == "if":
            choice = Node("if", parts=[_Expression(rest).whole(), Node("block"), Node("block")])
            here.append(choice)
            open_blocks += [("endif", choice.parts[2]), ("then", choice.parts[1])]
        elif word in ("elif", "else") and open_blocks[-1][0] == "then":
            open_blocks.pop()
            if word == "elif":
                choice = Node("if", parts=[_Expression(rest).whole(), Node("block"), Node("block")])
                open_blocks[-1][1].parts.append(choice)
                open_blocks[-1] = ("endif", choice.parts[2])
                open_blocks.append(("then", choice.parts[1]))
        else:
            if word == "endif" and open_blocks[-1][0] == "then":
                open_blocks.pop()
            if len(open_blocks) == 1 or open_blocks.pop()[0] != word:
                raise TemplateError(f"unexpected {word!r}")
    if len(open_blocks) > 1:
        raise TemplateError("a block is not closed")
    return root


_OPERATIONS = {"+": lambda a, b: a + b, "==": lambda a, b: a == b, "!=": lambda a, b: a != b}


def fold(node: Node, filters: dict[str, Callable]) -> Node:
    """The tree with its constant parts computed, and neighbouring texts joined."""
    parts = [fold(p, filters) for p in node.parts]
    constant = [p.kind == "const" for p in parts]
    if node.kind == "filter" and node.value not in filters:
        raise TemplateError(f"no filter {node.value!r}")
    if node.kind == "block":
        joined: list[Node] = []
        for p in parts:
            for q in p.parts if p.kind == "block" else [p]:
                if q.kind == "const" and joined and joined[-1].kind == "const":
                    joined[-1] = Node("const", str(joined[-1].value) + str(q.value))
                else:
                    joined.append(q)
        return Node("block", parts=joined)
    if node.kind == "if" and constant[0]:
        return parts[1] if parts[0].value else parts[2]
    if parts and all(constant):
        values = [p.value for p in parts]
        if node.kind in _OPERATIONS:
            return Node("const", _OPERATIONS[node.kind](*values))
        if node.kind == "filter":
            return Node("const", filters[node.value](str(values[0])))
        if node.kind == "not":
            return Node("const", not values[0])
        if node.kind in ("and", "or"):
            return Node("const", (values[0] and values[1]) if node.kind == "and" else (values[0] or values[1]))
    return Node(node.kind, node.value, parts)


class _Output:
    """Text written so far, and the spans to learn."""

    def __init__(self) -> None:
        self.texts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, value: object) -> None:
        text = "" if value is None else str(value)
        self.texts.append(text)
        self.length += len(text)


def _value(node: Node, filters: dict[str, Callable]) -> Callable[[dict], object]:
    """Function that computes an expression from the names in reach."""
    if node.kind == "const":
        return lambda names: node.value
    if node.kind == "name":
        return lambda names: names.get(node.value)
    parts = [_value(p, filters) for p in node.parts]
    if node.kind == "item":
        def item(names: dict) -> object:
            holder, key = parts[0](names), parts[1](names)
            if isinstance(holder, dict):
                return holder.get(key)
            return holder[key] if isinstance(holder, list) and isinstance(key, int) and key < len(holder) else None

        return item
    if node.kind == "filter":
        change = filters[node.value]
        return lambda names: change("" if (v := parts[0](names)) is None else str(v))
    if node.kind == "not":
        return lambda names: not parts[0](names)
    if node.kind == "and":
        return lambda names: parts[0](names) and parts[1](names)
    if node.kind == "or":
        return lambda names: parts[0](names) or parts[1](names)
    operation = _OPERATIONS[node.kind]
    return lambda names: operation(parts[0](names), parts[1](names))


def _writer(node: Node, filters: dict[str, Callable]) -> Callable[[dict, _Output], None]:
    """Function that writes what a node stands for."""
    if node.kind == "block":
        steps = [_writer(p, filters) for p in node.parts]

        def block(names: dict, out: _Output) -> None:
            for step in steps:
                step(names, out)

        return block
    if node.kind == "for":
        values, body = _value(node.parts[0], filters), _writer(node.parts[1], filters)

        def loop(names: dict, out: _Output) -> None:
            for value in values(names) or []:
                body({**names, node.value: value}, out)

        return loop
    if node.kind == "if":
        test, then, other = _value(node.parts[0], filters), *[_writer(p, filters) for p in node.parts[1:]]
        return lambda names, out: (then if test(names) else other)(names, out)
    if node.kind == "set":
        value = _value(node.parts[0], filters)
        return lambda names, out: names.__setitem__(node.value, value(names))
    if node.kind == "generation":
        body = _writer(node.parts[0], filters)

        def learn(names: dict, out: _Output) -> None:
            start = out.length
            body(names, out)
            out.spans.append((start, out.length))

        return learn
    value = _value(node, filters)
    return lambda names, out: out.write(value(names))


def compile_template(template: str, controls: list[str]) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """Function from the template's names to the text and the spans to learn, in code points.

    ``controls`` are the strings that mean something to the model; ``escape`` breaks them up.
    """
    filters = {"escape": escaper(controls)[0], "trim": str.strip, "upper": str.upper, "lower": str.lower}
    write = _writer(fold(parse(template), filters), filters)

    def render(**names: object) -> tuple[str, list[tuple[int, int]]]:
        out = _Output()
        write(dict(names), out)
        return "".join(out.texts), out.spans

    return render
