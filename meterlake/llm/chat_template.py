"""Compile a chat template into Python closures that render text and record loss spans."""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from operator import itemgetter
from typing import Any

from meterlake.llm.template_syntax import (
    Branch,
    Conditional,
    Constant,
    Expression,
    Field,
    Generation,
    Literal,
    Loop,
    Node,
    Output,
    TemplateError,
    parse_template,
)

_CHAR_REF_PREFIX = "&#"
_CHAR_REF_PATTERN = re.compile(r"&#([0-9]+);")

_Turn = Mapping[str, Any]


class _RenderBuffer:
    """Accumulates rendered text and the spans that the model is trained to generate."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.length = 0
        self.loss_spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


class ChatTemplate:
    """A compiled chat template. See template_syntax for the template language.

    A template has exactly one loop over the messages, at the top level. Each turn therefore depends
    only on its message and position, so any slice of a conversation can be rendered independently.

    Message content cannot inject any of the `control_strings`: their first character is escaped as
    a character reference, as in &#60;/s>, which unescape reverses. Template text is not escaped.
    """

    def __init__(
        self,
        source: str,
        control_strings: Sequence[str],
        constants: Mapping[str, Any] | None = None,
    ):
        self._needs_escape = _build_escape_pattern(control_strings)
        self.tree = parse_template(source, constants or {})
        loop_indices = [i for i, node in enumerate(self.tree) if isinstance(node, Loop)]
        if not loop_indices:
            raise TemplateError(
                "a template needs a loop over the messages at its top level"
            )
        self._opening = self._compile(self.tree[: loop_indices[0]])
        self._turn = self._compile(self.tree[loop_indices[0]].body)
        self._closing = self._compile(self.tree[loop_indices[0] + 1 :])

    def render(
        self, messages: Sequence[_Turn], offset: int = 0, length: int | None = None
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the text and loss spans for messages (role, text) starting at index `offset`.

        Pass the full conversation's `length` if it continues after these messages.
        """
        buffer = _RenderBuffer()
        end = offset + len(messages)
        length = length or end
        if offset == 0:
            self._opening({}, buffer)
        for i, message in enumerate(messages, offset):
            loop_vars = {
                "index": i + 1,
                "index0": i,
                "first": i == 0,
                "last": i + 1 == length,
            }
            self._turn({**message, **loop_vars, "length": length}, buffer)
        if end == length:
            self._closing({}, buffer)
        return "".join(buffer.pieces), buffer.loss_spans

    def _compile(self, nodes: Iterable[Node]) -> Callable[[_Turn, _RenderBuffer], None]:
        return _compile_block(nodes, self._needs_escape, generating=False)


def unescape(text: str) -> str:
    """Decode character references to recover the original message content."""
    return _CHAR_REF_PATTERN.sub(lambda match: chr(int(match[1])), text)


def _escape(escape_pattern: re.Pattern, text: str) -> str:
    return escape_pattern.sub(lambda match: f"{_CHAR_REF_PREFIX}{ord(match[0])};", text)


def _build_escape_pattern(control_strings: Sequence[str]) -> re.Pattern:
    """Build a regex that matches the first character of each control string.

    A partial control string at the end of the text also matches, as later output could complete it.
    """
    for control in control_strings:
        if re.search(r"[&;]|^#?[0-9]*$", control):
            raise TemplateError(
                f"the control string {control!r} could arise from escaping"
            )
    alternatives = []
    for control in (*control_strings, _CHAR_REF_PREFIX):
        partial_patterns = [
            rf"{re.escape(control[1:end])}\Z" for end in range(1, len(control))
        ]
        lookahead = "|".join([re.escape(control[1:]), *partial_patterns])
        alternatives.append(f"{re.escape(control[0])}(?={lookahead})")
    return re.compile("|".join(alternatives))


def _compile_block(
    nodes: Iterable[Node], escape_pattern: re.Pattern, generating: bool
) -> Callable[[_Turn, _RenderBuffer], None]:
    renderers = [_compile_node(node, escape_pattern, generating) for node in nodes]

    def render_block(turn: _Turn, buffer: _RenderBuffer) -> None:
        for renderer in renderers:
            renderer(turn, buffer)

    return renderers[0] if len(renderers) == 1 else render_block


def _compile_node(
    node: Node, escape_pattern: re.Pattern, generating: bool
) -> Callable[[_Turn, _RenderBuffer], None]:
    match node:
        case Literal(text):
            return lambda turn, buffer: buffer.write(text)
        case Output(expression):
            evaluate = _compile_expression(expression)
            return lambda turn, buffer: buffer.write(
                _escape(escape_pattern, str(evaluate(turn)))
            )
        case Branch(condition, then, otherwise):
            test = _compile_expression(condition)
            render_then = _compile_block(then, escape_pattern, generating)
            render_else = _compile_block(otherwise, escape_pattern, generating)
            return lambda turn, buffer: (render_then if test(turn) else render_else)(
                turn, buffer
            )
        case Generation(nodes) if not generating:
            render_body = _compile_block(nodes, escape_pattern, generating=True)

            def render_with_loss_span(turn: _Turn, buffer: _RenderBuffer) -> None:
                start = buffer.length
                render_body(turn, buffer)
                buffer.loss_spans.append((start, buffer.length))

            return render_with_loss_span
    raise TemplateError("there is a second loop, or a generation block inside another")


def _compile_expression(expression: Expression) -> Callable[[_Turn], Any]:
    match expression:
        case Constant(value):
            return lambda turn: value
        case Field(name):
            return itemgetter(name)
        case Conditional():
            test, then, otherwise = map(_compile_expression, expression)
            return lambda turn: then(turn) if test(turn) else otherwise(turn)
    function = expression.function
    operands = list(map(_compile_expression, expression.operands))
    return lambda turn: function(*[operand(turn) for operand in operands])
