"""A small template language for conversations, compiled to Python closures.

A template is text with expressions ``{{ turn.text }}`` and blocks: ``{% for turn in turns %}``,
``{% if ... %} {% elif ... %} {% else %}`` and ``{% generation %}``, each closed by ``{% end... %}``. What a
generation block writes is what a model learns to say. Templates can read the values they are
given and call the functions they are given, and nothing else: names, items of mappings,
comparisons, ``and``/``or``/``not``, ``+`` and conditional expressions are all there is.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
_COMPARE = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.LtE: operator.le,
            ast.Gt: operator.gt, ast.GtE: operator.ge, ast.In: lambda a, b: a in b,
            ast.NotIn: lambda a, b: a not in b}


class TemplateError(ValueError):
    """A template that can't be compiled, with what is wrong with it."""


@dataclass(frozen=True)
class Constant:
    """An expression whose value is known when the template is compiled."""

    value: object


@dataclass
class Rendered:
    """The text of a rendering and the spans in it (code points) that generation blocks wrote."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, value: object) -> None:
        text = "" if value is None else str(value)
        self.parts.append(text)
        self.length += len(text)

    @property
    def text(self) -> str:
        return "".join(self.parts)


Value = Constant | Callable[[dict], object]
Step = Callable[[dict, Rendered], None]


def compile_template(source: str, functions: Mapping[str, Callable] | None = None) -> Callable[..., Rendered]:
    """Compile a template into a function of its variables, given by keyword.

    ``functions`` are what expressions may call; they should depend on their arguments alone, because
    calls with constant arguments are made once, here. Raises ``TemplateError``.
    """
    compiler = _Compiler(dict(functions or {}), [piece for piece in _TAG.split(source) if piece])
    body, end = compiler.block(())
    if end:
        raise TemplateError(f"unexpected {end}")

    def render(**variables: object) -> Rendered:
        out = Rendered()
        body(variables, out)
        return out
    return render


class _Compiler:
    def __init__(self, functions: dict[str, Callable], pieces: list[str]) -> None:
        self.functions, self.pieces = functions, pieces[::-1]

    def block(self, ends: tuple[str, ...]) -> tuple[Step, str]:
        """Steps up to one of the tags in ``ends`` (or the end of the template), and that tag's text."""
        steps: list[Step | str] = []
        while self.pieces:
            piece = self.pieces.pop()
            if not _TAG.fullmatch(piece) and re.search(r"\{[{%]", piece):
                raise TemplateError(f"a tag isn't closed: {piece[:40]!r}")
            if piece.startswith("{{"):
                value = self.expression(piece[2:-2])
                if isinstance(value, Constant):
                    steps.append("" if value.value is None else str(value.value))
                else:
                    steps.append(lambda env, out, value=value: out.write(value(env)))
            elif not piece.startswith("{%"):
                steps.append(piece)
            else:
                word, _, rest = piece[2:-2].strip().partition(" ")
                if word in ends:
                    return _sequence(steps), f"{word} {rest}".strip()
                steps.append(self.statement(word, rest))
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return _sequence(steps), ""

    def statement(self, word: str, rest: str) -> Step:
        if word == "if":
            return self.choice(rest)
        if word == "generation":
            body, _ = self.block(("endgeneration",))
            return _generation(body)
        if word == "for" and (named := re.fullmatch(r"\s*([A-Za-z]\w*)\s+in\s+(.+)", rest, re.S)):
            items = _called(self.expression(named[2]))
            body, _ = self.block(("endfor",))
            return _loop(named[1], items, body)
        raise TemplateError(f"unknown tag: {word} {rest}".strip())

    def choice(self, condition: str) -> Step:
        test = self.expression(condition)
        then, end = self.block(("elif", "else", "endif"))
        other: Step = _sequence([])
        if end.startswith("elif"):
            other = self.choice(end[4:])
        elif end == "else":
            other, _ = self.block(("endif",))
        if isinstance(test, Constant):
            return then if test.value else other
        return lambda env, out: (then if test(env) else other)(env, out)

    def expression(self, source: str) -> Value:
        try:
            return self.value(ast.parse(source.strip(), mode="eval").body)
        except SyntaxError as error:
            raise TemplateError(f"can't read the expression {source.strip()!r}") from error

    def value(self, node: ast.expr) -> Value:
        match node:
            case ast.Constant(value=str() | int() | float() | bool() | None):
                return Constant(node.value)
            case ast.Name():
                return lambda env, name=node.id: env[name]
            case ast.Attribute():
                return _folded(lambda of: of[node.attr], self.value(node.value))
            case ast.Subscript():
                return _folded(operator.getitem, self.value(node.value), self.value(node.slice))
            case ast.UnaryOp(op=ast.Not()):
                return _folded(operator.not_, self.value(node.operand))
            case ast.BinOp(op=ast.Add()):
                return _folded(operator.add, self.value(node.left), self.value(node.right))
            case ast.Compare(ops=[op]) if type(op) in _COMPARE:
                return _folded(_COMPARE[type(op)], self.value(node.left), self.value(node.comparators[0]))
            case ast.BoolOp():
                return _either([self.value(v) for v in node.values], isinstance(node.op, ast.Or))
            case ast.IfExp():
                test, then, other = map(self.value, (node.test, node.body, node.orelse))
                if isinstance(test, Constant):
                    return then if test.value else other
                then, other = _called(then), _called(other)
                return lambda env: then(env) if test(env) else other(env)
            case ast.Call(func=ast.Name(), keywords=[]) if node.func.id in self.functions:
                return _folded(self.functions[node.func.id], *map(self.value, node.args))
        raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")


def _called(value: Value) -> Callable[[dict], object]:
    return (lambda env: value.value) if isinstance(value, Constant) else value


def _folded(function: Callable, *operands: Value) -> Value:
    """Apply a function now if all operands are known, else whenever the template is rendered."""
    if all(isinstance(x, Constant) for x in operands):
        return Constant(function(*(x.value for x in operands)))
    calls = [_called(x) for x in operands]
    return lambda env: function(*(call(env) for call in calls))


def _either(values: list[Value], stop_at: bool) -> Value:
    """``or`` (``stop_at`` true) and ``and``: the first value that decides, else the last one."""
    if isinstance(values[0], Constant):
        decided = bool(values[0].value) == stop_at or len(values) == 1
        return values[0] if decided else _either(values[1:], stop_at)
    calls = [_called(v) for v in values]

    def decide(env: dict) -> object:
        for call in calls:
            if bool(result := call(env)) == stop_at:
                break
        return result
    return decide


def _sequence(steps: list[Step | str]) -> Step:
    """One step from many, with neighbouring texts joined."""
    joined: list = []
    for step in steps:
        if isinstance(step, str) and joined and isinstance(joined[-1], str):
            joined[-1] += step
        else:
            joined.append(step)
    calls = [(lambda env, out, text=s: out.write(text)) if isinstance(s, str) else s for s in joined if s != ""]

    def run(env: dict, out: Rendered) -> None:
        for call in calls:
            call(env, out)
    return calls[0] if len(calls) == 1 else run


def _generation(body: Step) -> Step:
    def run(env: dict, out: Rendered) -> None:
        start = out.length
        body(env, out)
        out.spans.append((start, out.length))
    return run


def _loop(name: str, items: Callable[[dict], object], body: Step) -> Step:
    def run(env: dict, out: Rendered) -> None:
        for item in items(env):
            body({**env, name: item}, out)
    return run
