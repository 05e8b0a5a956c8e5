"""Parse chat templates into a syntax tree, with constant folding.

    {{ expression }}    {# comment #}    {% generation %} ... {% endgeneration %}
    {% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}
    {% for message in messages %} ... {% endfor %}

A hyphen inside a delimiter, as in {%- and -%}, strips the whitespace on that side. Expressions
support literals, named constants, +, -, %, comparisons, in, and, or, not, `a if test else b`, and
the functions trim, upper, lower and length. Loops also expose message.role, message.text,
loop.index (1-based), loop.index0, loop.first, loop.last and loop.length.

Templates cannot access anything else. Names and operations are resolved against allowlists at parse
time, and template source is never executed as Python.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from typing import Any, NamedTuple


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported name or construct."""


class Constant(NamedTuple):
    value: Any


class Field(NamedTuple):
    name: str


class Operation(NamedTuple):
    function: Callable
    operands: tuple["Expression", ...]


class Conditional(NamedTuple):
    test: "Expression"
    then: "Expression"
    otherwise: "Expression"


class Literal(NamedTuple):
    text: str


class Output(NamedTuple):
    value: "Expression"


class Branch(NamedTuple):
    test: "Expression"
    then: list["Node"]
    otherwise: list["Node"]


class Generation(NamedTuple):
    body: list["Node"]


class Loop(NamedTuple):
    body: list["Node"]


Expression = Constant | Field | Operation | Conditional
Node = Literal | Output | Branch | Generation | Loop

_TAG_PATTERN = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.DOTALL)
_MESSAGE_FIELDS = ("role", "text")
_LOOP_FIELDS = ("index", "index0", "first", "last", "length")
_TEXT_FUNCTIONS = {"trim": str.strip, "upper": str.upper, "lower": str.lower}
_FUNCTIONS = {**_TEXT_FUNCTIONS, "length": len}
# Excludes * and %-formatting, which could produce values much larger than their operands.
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda number, divisor: divmod(number, divisor)[1],
    ast.Not: operator.not_,
    ast.USub: operator.neg,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
}


def parse_template(source: str, constants: Mapping[str, Any]) -> list[Node]:
    """Parse a template into a syntax tree, folding constant expressions and branches."""
    values = {"true": True, "false": False, **constants}
    scope = {name: Constant(value) for name, value in values.items()}
    return _parse_block(_tokens(source), scope, ("",))[0]


def _tokens(source: str) -> Iterator[tuple[str, str]]:
    """Yield (kind, content) tokens. The kind is plain text, {{, a keyword, or empty at the end."""
    segments = _TAG_PATTERN.split(source)
    for position, segment in enumerate(segments):
        if position % 2 == 0:
            if re.search(r"\{[{%#]", segment):
                raise TemplateError(f"a tag is not closed in {segment!r}")
            prev_tag = "".join(segments[position - 1 : position])
            lookahead = segments[position + 1 :][:1]
            segment = segment.lstrip() if prev_tag[-3:-2] == "-" else segment
            yield "plain text", (
                segment.rstrip() if lookahead and lookahead[0][2] == "-" else segment
            )
            continue
        content = segment[2:-2].removeprefix("-").removesuffix("-").strip()
        if segment.startswith("{{"):
            yield "{{", content
        elif segment.startswith("{%"):
            keyword, *rest = content.split(None, 1) or [segment]
            yield keyword, "".join(rest)
    yield "", ""


def _parse_block(
    tokens: Iterator[tuple[str, str]],
    scope: dict[str, Expression],
    terminators: tuple[str, ...],
) -> tuple[list[Node], str, str]:
    """Parse up to a terminator keyword and return the nodes, that keyword and its content."""
    nodes: list[Node] = []
    while True:
        kind, content = next(tokens)
        if kind in terminators:
            return nodes, kind, content
        for node in _parse_statement(kind, content, tokens, scope):
            if isinstance(node, Literal) and nodes and isinstance(nodes[-1], Literal):
                node = Literal(nodes.pop().text + node.text)
            nodes.append(node)


def _parse_statement(
    kind: str,
    content: str,
    tokens: Iterator[tuple[str, str]],
    scope: dict[str, Expression],
) -> list[Node]:
    if kind == "plain text":
        return [Literal(content)] if content else []
    if kind == "{{":
        return _build_output(_parse_expression(content, scope))
    if kind == "generation":
        return [Generation(_parse_block(tokens, scope, ("endgeneration",))[0])]
    if kind == "if":
        test = _parse_expression(content, scope)
        then, terminator, rest = _parse_block(tokens, scope, ("elif", "else", "endif"))
        if terminator == "elif":
            return _build_branch(
                test, then, _parse_statement("if", rest, tokens, scope)
            )
        return _build_branch(
            test,
            then,
            _parse_block(tokens, scope, ("endif",))[0] if terminator == "else" else [],
        )
    if kind == "for" and (header := re.fullmatch(r"(\w+)\s+in\s+messages", content)):
        fields = {f"{header[1]}.{field}": Field(field) for field in _MESSAGE_FIELDS}
        fields |= {f"loop.{field}": Field(field) for field in _LOOP_FIELDS}
        return [Loop(_parse_block(tokens, scope | fields, ("endfor",))[0])]
    raise TemplateError(f"unexpected {kind or 'end of the template'} {content}".strip())


def _build_branch(
    test: Expression, then: list[Node], otherwise: list[Node]
) -> list[Node]:
    if isinstance(test, Constant):
        return then if test.value else otherwise
    return [Branch(test, then, otherwise)]


def _build_output(expression: Expression) -> list[Node]:
    """Separate template literals from message content, since only the latter is escaped."""
    match expression:
        case Constant(constant):
            return [Literal(str(constant))]
        case Conditional(test, then, otherwise):
            return _build_branch(test, _build_output(then), _build_output(otherwise))
        case Operation(operator.add, (left, right)) if _is_text(left) and _is_text(
            right
        ):
            return _build_output(left) + _build_output(right)
    return [Output(expression)]


def _is_text(expression: Expression) -> bool:
    match expression:
        case Constant(constant):
            return isinstance(constant, str)
        case Field(name):
            return name in _MESSAGE_FIELDS
        case Conditional(_, left, right) | Operation(operator.add, (left, right)):
            return _is_text(left) and _is_text(right)
    return expression.function in _TEXT_FUNCTIONS.values()


def _parse_expression(source: str, scope: dict[str, Expression]) -> Expression:
    try:
        return _convert_ast_node(ast.parse(f"({source})", mode="eval").body, scope)
    except (SyntaxError, TypeError, ArithmeticError) as error:
        raise TemplateError(f"cannot make sense of {source!r}: {error}") from error


def _convert_ast_node(node: ast.expr, scope: dict[str, Expression]) -> Expression:
    def convert(*children: ast.expr) -> list[Expression]:
        return [_convert_ast_node(child, scope) for child in children]

    match node:
        case ast.Constant(str() | int() as value):
            return Constant(value)
        case ast.Name() | ast.Attribute() if ast.unparse(node) in scope:
            return scope[ast.unparse(node)]
        case ast.List([_, *_] as items) | ast.Tuple([_, *_] as items):
            return _build_operation(lambda *values: values, *convert(*items))
        case ast.Call(ast.Name(name), [argument], []) if name in _FUNCTIONS:
            return _build_operation(_FUNCTIONS[name], *convert(argument))
        case ast.UnaryOp(op, operand) if type(op) in _OPERATORS:
            return _build_operation(_OPERATORS[type(op)], *convert(operand))
        case ast.BinOp(a, op, b) | ast.Compare(a, [op], [b]) if type(op) in _OPERATORS:
            return _build_operation(_OPERATORS[type(op)], *convert(a, b))
        case ast.IfExp(test, then, otherwise):
            return _build_conditional(*convert(test, then, otherwise))
        case ast.BoolOp(op, [first, *rest]):
            a, b = convert(first, ast.BoolOp(op, rest) if len(rest) > 1 else rest[0])
            return (
                _build_conditional(a, b, a)
                if isinstance(op, ast.And)
                else _build_conditional(a, a, b)
            )
    raise TemplateError(f"{ast.unparse(node)} is not part of the template language")


def _build_operation(function: Callable, *operands: Expression) -> Expression:
    if all(isinstance(operand, Constant) for operand in operands):
        return Constant(function(*(operand.value for operand in operands)))
    return Operation(function, operands)


def _build_conditional(
    test: Expression, then: Expression, otherwise: Expression
) -> Expression:
    if isinstance(test, Constant):
        return then if test.value else otherwise
    return Conditional(test, then, otherwise)
