"""A small template language for conversations, compiled to Python closures.

    text                                     stands for itself
    {{ message.text | escape }}              a value; filters: escape, trim, upper, lower
    {% for message in messages %} … {% endfor %}
    {% if message.role == "user" %} … {% elif … %} … {% else %} … {% endif %}
    {% generation %} … {% endgeneration %}   what a model is trained to write

Values are string literals, names and their fields, joined by ``+`` and compared by
``==``, ``!=``, ``and``, ``or`` and ``not``. ``loop.first`` is true in a loop's first
round. There are no calls, no imports and no attributes of Python objects, so a
template can only read what it is given.

``escape`` puts a backslash before each character that control strings are made of.
A control string in a template is therefore never equal to anything inside an
escaped text, and ``unescape`` gives the text back.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

CONTROL = str.maketrans({c: "\\" + c for c in "\\<|"})
TAG = re.compile(r"(\{%.*?%\}|\{\{.*?\}\})", re.DOTALL)
TOKEN = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|([A-Za-z_]\w*)|(==|!=|[.+|()]))""")


def escape(text: str) -> str:
    return text.translate(CONTROL)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}
OPERATIONS: dict[str, Callable] = {
    "+": lambda a, b: a + b,
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
    "not": lambda a: not a,
} | FILTERS
LEVELS = (("or",), ("and",), ("==", "!="), ("+",))


class TemplateError(ValueError):
    """A template that does not follow the language."""


# An expression is ("value", v), ("name", path) or (operation, operand, …).


def _operation(name: str, *operands: tuple) -> tuple:
    """The operation, or its value where all operands are known."""
    if all(x[0] == "value" for x in operands):
        return "value", OPERATIONS[name](*(x[1] for x in operands))
    return name, *operands


def parse_expression(source: str) -> tuple:
    tokens, at = [], 0
    source = source.strip()
    while at < len(source):
        found = TOKEN.match(source, at)
        if not found:
            raise TemplateError(f"can't read {source[at:]!r}")
        tokens.append(found)
        at = found.end()
    tokens.reverse()

    def peek() -> str:
        return tokens[-1][0].strip() if tokens else ""

    def take(expected: str = "") -> re.Match:
        if not tokens or expected and peek() != expected:
            raise TemplateError(f"{expected or 'a value'} is missing in {source!r}")
        return tokens.pop()

    def level(n: int) -> tuple:
        if n == len(LEVELS):
            return filtered()
        if n == 2 and peek() == "not":
            take()
            return _operation("not", level(2))
        left = level(n + 1)
        while peek() in LEVELS[n]:
            left = _operation(take()[0].strip(), left, level(n + 1))
        return left

    def filtered() -> tuple:
        if peek() == "(":
            take()
            value = level(0)
            take(")")
        elif (token := take())[1]:
            value = "value", re.sub(r"\\(.)", lambda m: {"n": "\n", "t": "\t"}.get(m[1], m[1]), token[1][1:-1], flags=re.DOTALL)
        elif token[2]:
            path = [token[2]]
            while peek() == ".":
                take()
                path.append(take()[2] or "")
            value = "name", tuple(path)
        else:
            raise TemplateError(f"a value is missing in {source!r}")
        while peek() == "|":
            take()
            if peek() not in FILTERS:
                raise TemplateError(f"no filter {peek()!r}")
            value = _operation(take()[2], value)
        return value

    tree = level(0)
    if tokens:
        raise TemplateError(f"{peek()!r} is too much in {source!r}")
    return tree


def parse(template: str) -> list[tuple]:
    """The template's syntax tree: a list of text, out, if, for and generation nodes."""
    parts = TAG.split(template)[::-1]

    def block(ends: tuple[str, ...]) -> tuple[list[tuple], str]:
        nodes: list[tuple] = []
        while parts:
            part = parts.pop()
            if part.startswith("{{"):
                value = parse_expression(part[2:-2])
                part = str(value[1]) if value[0] == "value" else ""
                if value[0] != "value":
                    nodes.append(("out", value))
            elif part.startswith("{%"):
                words = part[2:-2].strip()
                head, _, rest = words.partition(" ")
                if head in ends:
                    return nodes, words
                nodes += statement(head, rest)
                continue
            if part and nodes and nodes[-1][0] == "text":
                nodes[-1] = "text", nodes[-1][1] + part
            elif part:
                nodes.append(("text", part))
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return nodes, ""

    def statement(head: str, rest: str) -> list[tuple]:
        if head == "generation":
            return [("generation", block(("endgeneration",))[0])]
        if head == "for":
            found = re.fullmatch(r"(\w+)\s+in\s+(\w+)", rest.strip())
            if not found:
                raise TemplateError(f"can't read for {rest!r}")
            return [("for", found[1], found[2], block(("endfor",))[0])]
        if head != "if":
            raise TemplateError(f"unexpected {head!r}")
        branches, words = [], f"if {rest}"
        while words != "endif":
            test = ("value", True) if words == "else" else parse_expression(words.partition(" ")[2])
            body, words = block(("endif",) if words == "else" else ("elif", "else", "endif"))
            if test[0] != "value" or test[1]:
                branches.append((test, body))
        if branches and branches[0][0][0] == "value":
            return branches[0][1]
        return [("if", branches)]

    return block(())[0]


def _evaluator(tree: tuple) -> Callable[[dict], object]:
    kind, *operands = tree
    if kind == "value":
        return lambda scope: operands[0]
    if kind == "name":
        first, *fields = operands[0]

        def look_up(scope: dict) -> object:
            value = scope[first]
            for field in fields:
                value = value[field]
            return value

        return look_up
    inner = [_evaluator(x) for x in operands]
    if kind in ("and", "or"):
        a, b = inner
        return (lambda scope: a(scope) and b(scope)) if kind == "and" else (lambda scope: a(scope) or b(scope))
    return lambda scope: OPERATIONS[kind](*(f(scope) for f in inner))


Piece = tuple[str, bool]


def _renderer(nodes: list[tuple], generated: bool) -> Callable[[dict], Iterator[Piece]]:
    """A closure that yields pieces of text, each with whether a generation block holds it."""
    steps: list[Callable[[dict], Iterable[Piece]]] = []
    for kind, *rest in nodes:
        if kind == "text":
            steps.append(lambda scope, pieces=((rest[0], generated),): pieces)
        elif kind == "out":
            steps.append(lambda scope, value=_evaluator(rest[0]): ((str(value(scope)), generated),))
        elif kind == "generation":
            steps.append(_renderer(rest[0], True))
        elif kind == "if":
            branches = [(_evaluator(test), _renderer(body, generated)) for test, body in rest[0]]
            steps.append(lambda scope, branches=branches: next((body(scope) for test, body in branches if test(scope)), ()))
        else:
            name, source, body = rest

            def loop(scope: dict, name=name, source=source, body=_renderer(body, generated)) -> Iterator[Piece]:
                for i, item in enumerate(scope[source]):
                    yield from body(scope | {name: item, "loop": {"first": i == 0}})

            steps.append(loop)

    def render(scope: dict) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope)

    return render


@lru_cache(maxsize=32)
def compiled(template: str) -> Callable[[dict], Iterator[Piece]]:
    """The template as a function of its names; it reads a list of messages lazily, one by one."""
    return _renderer(parse(template), False)
