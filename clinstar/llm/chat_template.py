"""A small template language for chat formats, compiled to Python closures.

A template is text with ``{{ value }}`` outputs and ``{% ... %}`` blocks:
``for x in xs`` / ``endfor``, ``if`` / ``elif`` / ``else`` / ``endif`` and
``generation`` / ``endgeneration``, which marks what a model should learn to
say. Values are names, their fields (``message.text``), strings, numbers,
``==``, ``!=``, ``in``, ``and``, ``or``, ``not``, ``+`` and the filters
``trim``, ``lower`` and ``upper``. Nothing else exists, so a template cannot
call code, reach attributes of Python objects or run forever.

The text is parsed to a tree, constant parts are computed once, and the tree
becomes nested functions. Control strings inside output values are escaped, so
no value can end a turn or open one.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

FILTERS: dict[str, Callable[[str], str]] = {"trim": str.strip, "lower": str.lower, "upper": str.upper}
_OPERATORS = {
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.In: lambda a, b: a in b,
    ast.NotIn: lambda a, b: a not in b,
    ast.Add: operator.add,
}
_TAG = re.compile(r"\{\{(.*?)\}\}|\{%-?(.*?)-?%\}", re.DOTALL)


class TemplateError(ValueError):
    """The template is not written in the language above."""


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Field:
    owner: Any
    name: str


@dataclass(frozen=True)
class Apply:
    """A function without side effects and its operands."""

    function: Callable
    operands: tuple


@dataclass(frozen=True)
class Choice:
    """``and`` / ``or``: operands up to the first that decides."""

    stops_at: bool
    operands: tuple


@dataclass(frozen=True)
class Literal:
    text: str


@dataclass(frozen=True)
class Output:
    value: Any


@dataclass(frozen=True)
class For:
    name: str
    items: Any
    body: tuple


@dataclass(frozen=True)
class If:
    condition: Any
    then: tuple
    otherwise: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


class Escaper:
    """Makes control strings harmless inside texts, and restores them.

    A backslash is put after the first character of a control string. One that
    already has backslashes there gets one more, so that every text can be
    restored exactly.
    """

    def __init__(self, controls: tuple[str, ...]):
        parts = "|".join(re.escape(c[0]) + r"\\*" + re.escape(c[1:]) for c in sorted(controls, key=len, reverse=True))
        self._plain = re.compile(parts) if parts else None

    def escape(self, text: str) -> str:
        return self._plain.sub(lambda m: m[0][0] + "\\" + m[0][1:], text) if self._plain else text

    def restore(self, text: str) -> str:
        return self._plain.sub(lambda m: m[0][0] + m[0][1:].removeprefix("\\"), text) if self._plain else text


def _expression(source: str) -> Any:
    try:
        return _fold(ast.parse(source.strip(), mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"not an expression: {source.strip()!r}") from error


def _fold(node: ast.expr) -> Any:
    """The tree of an expression; parts without names are computed now."""
    match node:
        case ast.Constant(value=str() | int() | float() | bool() | None):
            return Constant(node.value)
        case ast.Name():
            return Name(node.id)
        case ast.Attribute():
            return Field(_fold(node.value), node.attr)
        case ast.Subscript(slice=ast.Constant(value=str())):
            return Field(_fold(node.value), node.slice.value)
        case ast.BoolOp():
            return Choice(isinstance(node.op, ast.Or), tuple(map(_fold, node.values)))
        case ast.UnaryOp(op=ast.Not()):
            function, operands = operator.not_, (_fold(node.operand),)
        case ast.BinOp(op=ast.BitOr(), right=ast.Name()) if node.right.id in FILTERS:
            function, operands = FILTERS[node.right.id], (_fold(node.left),)
        case ast.BinOp() if type(node.op) in _OPERATORS:
            function, operands = _OPERATORS[type(node.op)], (_fold(node.left), _fold(node.right))
        case ast.Compare(ops=[op]) if type(op) in _OPERATORS:
            function, operands = _OPERATORS[type(op)], (_fold(node.left), _fold(node.comparators[0]))
        case _:
            raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")
    if all(isinstance(o, Constant) for o in operands):
        try:
            return Constant(function(*(o.value for o in operands)))
        except TypeError as error:
            raise TemplateError(f"cannot compute {ast.unparse(node)}") from error
    return Apply(function, operands)


def parse(template: str) -> tuple:
    """The syntax tree of a template, with constants folded and literal texts joined."""
    tokens: list[tuple[str, str]] = []
    end = 0
    for tag in _TAG.finditer(template):
        tokens += [("text", template[end : tag.start()]), ("value", tag[1]) if tag[1] is not None else ("block", tag[2].strip())]
        end = tag.end()
    tokens.append(("text", template[end:]))
    tokens.reverse()
    body, closed_by = _body(tokens)
    if closed_by:
        raise TemplateError(f"{closed_by!r} closes nothing")
    return body


def _body(tokens: list[tuple[str, str]]) -> tuple[tuple, str]:
    """Nodes up to a block that closes or divides the body, and that block."""
    nodes: list = []

    def add(*more: Any) -> None:
        for node in more:
            if isinstance(node, Literal) and nodes and isinstance(nodes[-1], Literal):
                nodes[-1] = Literal(nodes[-1].text + node.text)
            elif node != Literal(""):
                nodes.append(node)

    while tokens:
        kind, source = tokens.pop()
        if kind == "text":
            add(Literal(source))
        elif kind == "value":
            add(Output(_expression(source)))
        elif loop := re.fullmatch(r"for\s+([A-Za-z_]\w*)\s+in\s+(.+)", source, re.DOTALL):
            add(For(loop[1], _expression(loop[2]), _closed(tokens, "endfor")))
        elif source.startswith("if "):
            add(*_branches(tokens, source[3:]))
        elif source == "generation":
            add(Generation(_closed(tokens, "endgeneration")))
        else:
            return tuple(nodes), source
    return tuple(nodes), ""


def _closed(tokens: list[tuple[str, str]], end: str) -> tuple:
    body, closed_by = _body(tokens)
    if closed_by != end:
        raise TemplateError(f"expected {end!r}, found {closed_by or 'the end'!r}")
    return body


def _branches(tokens: list[tuple[str, str]], condition: str) -> tuple:
    then, closed_by = _body(tokens)
    if closed_by.startswith("elif "):
        otherwise = _branches(tokens, closed_by[5:])
    elif closed_by == "else":
        otherwise = _closed(tokens, "endif")
    elif closed_by == "endif":
        otherwise = ()
    else:
        raise TemplateError(f"expected 'endif', found {closed_by or 'the end'!r}")
    test = _expression(condition)
    if isinstance(test, Constant):
        return then if test.value else otherwise
    return (If(test, then, otherwise),)


class _Page:
    """Collects rendered text and the places a model should learn."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.learned: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


class Template:
    """A compiled template. Control strings are escaped in every output value."""

    def __init__(self, source: str, controls: tuple[str, ...] = ()):
        self.escaper = Escaper(controls)
        self._write = self._sequence(parse(source))

    def render(self, **names: Any) -> tuple[str, list[tuple[int, int]]]:
        """The text, and start and end of each part inside ``generation`` blocks."""
        page = _Page()
        self._write(names, page)
        return "".join(page.parts), page.learned

    def _sequence(self, nodes: tuple) -> Callable[[dict, _Page], None]:
        steps = [self._statement(n) for n in nodes]

        def run(names: dict, page: _Page) -> None:
            for step in steps:
                step(names, page)

        return steps[0] if len(steps) == 1 else run

    def _statement(self, node: Any) -> Callable[[dict, _Page], None]:
        match node:
            case Literal(text):
                return lambda names, page: page.write(text)
            case Output(value):
                get, escape = _value(value), self.escaper.escape

                def output(names: dict, page: _Page) -> None:
                    found = get(names)
                    page.write("" if found is None else escape(str(found)))

                return output
            case For(name, items, body):
                get, inner = _value(items), self._sequence(body)

                def loop(names: dict, page: _Page) -> None:
                    for item in get(names) or ():
                        inner({**names, name: item}, page)

                return loop
            case If(condition, then, otherwise):
                test, yes, no = _value(condition), self._sequence(then), self._sequence(otherwise)
                return lambda names, page: (yes if test(names) else no)(names, page)
            case Generation(body):
                inner = self._sequence(body)

                def generation(names: dict, page: _Page) -> None:
                    start = page.length
                    inner(names, page)
                    page.learned.append((start, page.length))

                return generation
        raise TemplateError(f"unknown node {node!r}")


def _value(node: Any) -> Callable[[dict], Any]:
    match node:
        case Constant(value):
            return lambda names: value
        case Name(name):
            return lambda names: names.get(name)
        case Field(owner, name):
            get = _value(owner)

            def field(names: dict) -> Any:
                found = get(names)
                return found.get(name) if isinstance(found, dict) else None

            return field
        case Apply(function, operands):
            parts = [_value(o) for o in operands]
            return lambda names: function(*(p(names) for p in parts))
        case Choice(stops_at, operands):
            parts = [_value(o) for o in operands]

            def choose(names: dict) -> Any:
                found = None
                for part in parts:
                    found = part(names)
                    if bool(found) == stops_at:
                        break
                return found

            return choose
    raise TemplateError(f"unknown value {node!r}")
