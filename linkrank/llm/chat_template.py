"""A small template language for chat transcripts, compiled to Python closures.

Text is copied, ``{{ expression }}`` is inserted, and there are the statements
``{% for name in list %}``, ``{% if %}`` / ``{% elif %}`` / ``{% else %}`` and ``{% generation %}``,
each closed by its ``end...``. What stands in a generation block is text that a model learns
to produce. A ``-`` inside a tag's brackets drops the white space beside it.

Expressions have strings, whole numbers, true, false, none, names, ``a.b`` and ``a['b']`` (keys of
mappings only), ``+``, ``==``, ``!=``, ``in``, ``not``, ``and``, ``or``, parentheses and filters after ``|``.
In a loop, ``loop`` has first, last, index0 and index. Nothing else can be reached, so a
template from a stranger can neither call code nor read attributes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
TOKEN = re.compile(r"""\s*(?:(?P<string>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|[-+|().\[\]]))""", re.S)
ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
CONSTANTS = {"true": True, "false": False, "none": None}

#: A piece of output and whether it is under the generation mark; None where an item of a top-level loop ends.
Piece = tuple[str, bool] | None


def escape_controls(text: str) -> str:
    """Break every ``<|`` with a backslash; where backslashes stand between already, with one more."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape_controls(text: str) -> str:
    """Undo ``escape_controls``."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_line(text: str) -> str:
    """Escape control strings, backslashes and line breaks, so that a text fits in one line."""
    return escape_controls(text.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_line(text: str) -> str:
    """Undo ``escape_line``."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape_controls(text), flags=re.S)


FILTERS: dict[str, Callable[[str], str]] = {
    "trim": str.strip,
    "lower": str.lower,
    "upper": str.upper,
    "controls": escape_controls,
    "line": escape_line,
}


class TemplateError(ValueError):
    """The template isn't written in the language."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """An operation on the values of its parts."""

    operation: str
    parts: tuple


@dataclass(frozen=True)
class Output:
    value: Constant | Name | Apply


@dataclass(frozen=True)
class Loop:
    name: str
    items: Constant | Name | Apply
    body: tuple


@dataclass(frozen=True)
class Choice:
    condition: Constant | Name | Apply
    body: tuple
    otherwise: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


def _text(value: object) -> str:
    return "" if value is None else str(value)


def _key(mapping: object, key: object) -> object:
    return mapping.get(key) if isinstance(mapping, Mapping) else None


def _add(a: object, b: object) -> object:
    return a + b if type(a) is type(b) is int else _text(a) + _text(b)


OPERATIONS: dict[str, Callable] = {
    "+": _add,
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "in": lambda a, b: a in b if isinstance(b, (str, Mapping, list, tuple)) else False,
    "not": lambda a: not a,
    "key": _key,
} | {f"|{name}": (lambda f: lambda value: f(_text(value)))(f) for name, f in FILTERS.items()}


def _apply(operation: str, *parts) -> Constant | Apply:
    """The operation, or its value if all parts are constants."""
    if all(isinstance(p, Constant) for p in parts) and operation in OPERATIONS:
        return Constant(OPERATIONS[operation](*(p.value for p in parts)))
    if operation in ("and", "or") and isinstance(parts[0], Constant):
        return parts[1] if bool(parts[0].value) == (operation == "and") else parts[0]
    return Apply(operation, parts)


class _Expression:
    """Reads one expression, folding constants as it goes."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        source = source.rstrip()
        while at < len(source):
            found = TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"unexpected text in an expression: {source[at:]!r}")
            self.tokens.append((found.lastgroup, found[found.lastgroup]))
            at = found.end()

    def _next(self, *wanted: str) -> str | None:
        if self.tokens and self.tokens[0][0] != "string" and self.tokens[0][1] in wanted:
            return self.tokens.pop(0)[1]
        return None

    def _expect(self, sign: str) -> None:
        if not self._next(sign):
            raise TemplateError(f"{sign!r} is missing in an expression")

    def whole(self):
        value = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r} in an expression")
        return value

    def either(self):
        value = self.both()
        while self._next("or"):
            value = _apply("or", value, self.both())
        return value

    def both(self):
        value = self.negated()
        while self._next("and"):
            value = _apply("and", value, self.negated())
        return value

    def negated(self):
        if self._next("not"):
            return _apply("not", self.negated())
        value = self.total()
        while sign := self._next("==", "!=", "in"):
            value = _apply(sign, value, self.total())
        return value

    def total(self):
        value = self.single()
        while self._next("+"):
            value = _apply("+", value, self.single())
        return value

    def single(self):
        kind, token = self.tokens.pop(0) if self.tokens else (None, "")
        if kind == "string":
            value = Constant(re.sub(r"\\(.)", lambda m: ESCAPES.get(m[1], m[1]), token[1:-1], flags=re.S))
        elif kind == "number":
            value = Constant(int(token))
        elif kind == "name":
            value = Constant(CONSTANTS[token]) if token in CONSTANTS else Name(token)
        elif token == "(":
            value = self.either()
            self._expect(")")
        else:
            raise TemplateError("an expression ends too early")
        while sign := self._next(".", "[", "|"):
            if sign == "[":
                value = _apply("key", value, self.either())
                self._expect("]")
                continue
            kind, token = self.tokens.pop(0) if self.tokens else (None, "")
            if kind != "name" or sign == "|" and token not in FILTERS:
                raise TemplateError(f"{token!r} can't follow {sign!r}")
            value = _apply("key", value, Constant(token)) if sign == "." else _apply(f"|{token}", value)
        return value


def parse(source: str) -> tuple:
    """The template's syntax tree; constant text is joined and constant conditions are decided."""
    parts = TAG.split(source)
    for k in range(1, len(parts), 2):
        if parts[k][2] == "-":
            parts[k - 1] = parts[k - 1].rstrip()
        if parts[k][-3] == "-":
            parts[k + 1] = parts[k + 1].lstrip()
    body, end = _block([p for p in parts if p], ())
    if end:
        raise TemplateError(f"{end!r} closes nothing")
    return body


def _block(parts: list[str], ends: tuple[str, ...]) -> tuple[tuple, str]:
    """Statements up to one of ``ends``, which is returned with them."""
    body: list = []
    while parts:
        part = parts.pop(0)
        if not TAG.fullmatch(part):
            body.append(Output(Constant(part)))
            continue
        inner = part[2:-2].strip("-").strip()
        if part.startswith("{{"):
            body.append(Output(_Expression(inner).whole()))
            continue
        word, _, rest = inner.partition(" ")
        if word in ends:
            return _joined(body), inner
        if word == "for" and (found := re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.S)):
            inside, _ = _block(parts, ("endfor",))
            body.append(Loop(found[1], _Expression(found[2]).whole(), inside))
        elif word == "if":
            body += _choice(parts, rest)
        elif word == "generation":
            body.append(Generation(_block(parts, ("endgeneration",))[0]))
        else:
            raise TemplateError(f"{inner!r} isn't a statement here")
    if ends:
        raise TemplateError(f"{ends[-1]!r} is missing")
    return _joined(body), ""


def _choice(parts: list[str], condition: str) -> tuple:
    test = _Expression(condition).whole()
    inside, end = _block(parts, ("elif", "else", "endif"))
    otherwise: tuple = ()
    if end.startswith("elif"):
        otherwise = _choice(parts, end[4:])
    elif end == "else":
        otherwise, _ = _block(parts, ("endif",))
    if isinstance(test, Constant):
        return inside if test.value else otherwise
    return (Choice(test, inside, otherwise),)


def _joined(body: list) -> tuple:
    joined: list = []
    for node in body:
        if isinstance(node, Output) and isinstance(node.value, Constant):
            text = _text(node.value.value)
            if joined and isinstance(joined[-1], Output) and isinstance(joined[-1].value, Constant):
                text = joined.pop().value.value + text
            node = Output(Constant(text))
        joined.append(node)
    return tuple(joined)


def _value(node) -> Callable[[dict], object]:
    """A closure that gives an expression's value for the names in scope."""
    if isinstance(node, Constant):
        return lambda scope: node.value
    if isinstance(node, Name):
        return lambda scope: scope.get(node.name)
    parts = [_value(p) for p in node.parts]
    if node.operation == "and":
        return lambda scope: parts[0](scope) and parts[1](scope)
    if node.operation == "or":
        return lambda scope: parts[0](scope) or parts[1](scope)
    function = OPERATIONS[node.operation]
    return lambda scope: function(*(p(scope) for p in parts))


def _writer(body: tuple, marked: bool, top: bool) -> Callable[[dict], Iterator[Piece]]:
    """A closure that writes statements for the names in scope."""
    writers = [_statement(node, marked, top) for node in body]

    def write(scope: dict) -> Iterator[Piece]:
        for writer in writers:
            yield from writer(scope)

    return write


def _statement(node, marked: bool, top: bool) -> Callable[[dict], Iterable[Piece]]:
    if isinstance(node, Output):
        value = _value(node.value)
        return lambda scope: ((_text(value(scope)), marked),)
    if isinstance(node, Generation):
        return _writer(node.body, True, False)
    if isinstance(node, Choice):
        test, yes, no = _value(node.condition), _writer(node.body, marked, top), _writer(node.otherwise, marked, top)
        return lambda scope: yes(scope) if test(scope) else no(scope)
    items, inside = _value(node.items), _writer(node.body, marked, False)

    def repeat(scope: dict) -> Iterator[Piece]:
        found = items(scope)
        waiting = iter(() if found is None or isinstance(found, (str, int)) else found)
        item, index = next(waiting, waiting), 0
        while item is not waiting:  # one item is read ahead, so that the last one is known
            after = next(waiting, waiting)
            loop = {"first": index == 0, "last": after is waiting, "index0": index, "index": index + 1}
            yield from inside(scope | {node.name: item, "loop": loop})
            if top:
                yield None
            item, index = after, index + 1

    return repeat


def compile_template(source: str) -> Callable[..., Iterator[Piece]]:
    """A function that renders the template for named values, piece by piece.

    Lists may be iterators: a loop holds two of their items at a time.
    """
    write = _writer(parse(source), False, True)
    return lambda **values: write(values)
