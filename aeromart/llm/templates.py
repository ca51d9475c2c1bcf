"""Chat template compiler: parse to a syntax tree, fold constants, then compile to closures.

A template is text with ``{{ expression }}``, ``{% if %}``, ``{% elif %}``, ``{% else %}``,
``{% endif %}``, ``{% generation %}`` ... ``{% endgeneration %}`` around the training targets,
and one top-level ``{% for message in messages %}`` ... ``{% endfor %}``. A dash, as in ``{%-``,
strips the whitespace on that side. The loop exposes ``message.role``, ``message.text``,
``loop.index0``, ``loop.first`` and ``loop.last``.

Expressions support literals, comparisons, ``in``, ``and``, ``or``, ``not``, ``a if c else b``,
``+``, integer ``%``, ``trim`` and ``length``. No other names resolve, no Python attribute is ever
read and nothing is passed to ``eval``, so an untrusted template can only produce text.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any, NamedTuple

_TAG_PATTERN = re.compile(
    r"\{\{(?P<output>.*?)\}\}|\{%(?P<statement>.*?)%\}", re.DOTALL
)
_WHITESPACE_CONTROL_PATTERN = re.compile(r"\s*(\{[{%])-|-([}%]\})\s*")
_LOOP_VARIABLES = (
    "message.role",
    "message.text",
    "loop.index0",
    "loop.first",
    "loop.last",
)
_NAMED_LITERALS = {"true": True, "false": False, "none": None}
_FUNCTIONS = {"trim": str.strip, "length": len}
_OPERATORS = {
    ast.Add: operator.add,
    ast.Mod: lambda left, right: operator.index(left) % right,
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, container: item in container,
    ast.NotIn: lambda item, container: item not in container,
}


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported construct."""


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Variable:
    slot: int


@dataclass(frozen=True)
class Call:
    function: Callable
    arguments: tuple


@dataclass(frozen=True)
class Conditional:
    """An if/else on ``test``. The branches are either both expressions or both statement lists."""

    test: Any
    then: Any
    otherwise: Any


@dataclass(frozen=True)
class ShortCircuit:
    """An ``and``/``or``: the first operand whose truthiness equals ``decisive``, else the last."""

    decisive: bool
    operands: tuple


@dataclass(frozen=True)
class Emit:
    value: Any


@dataclass(frozen=True)
class GenerationBlock:
    body: list


class TemplateTree(NamedTuple):
    """The statements before, inside and after the message loop."""

    opening: list
    turn: list
    closing: list


@dataclass
class RenderedText:
    """Output buffer holding the rendered text and its generation spans, in code point offsets."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)


Renderer = Callable[[Sequence[tuple[str, str]], int, bool], RenderedText]


def compile_template(
    source: str, constants: Mapping[str, Any] | None = None
) -> Renderer:
    """Compile a template into a render function.

    The function takes consecutive (role, text) pairs, the index of the first pair, and whether they
    end the conversation. Turns are independent, so a long conversation can be rendered in chunks.
    """
    render_prefix, render_turn, render_suffix = map(
        _compile_block, parse_template(source, constants)
    )

    def render(
        messages: Sequence[tuple[str, str]], first_index: int, is_last_chunk: bool
    ) -> RenderedText:
        output = RenderedText()
        last_index = first_index + len(messages) - 1
        if first_index == 0:
            render_prefix((), output)
        for index, (role, text) in enumerate(messages, first_index):
            render_turn(
                (role, text, index, index == 0, is_last_chunk and index == last_index),
                output,
            )
        if is_last_chunk:
            render_suffix((), output)
        return output

    return render


def parse_template(
    source: str, constants: Mapping[str, Any] | None = None
) -> TemplateTree:
    """Parse a template into a syntax tree, constant-folding whatever is independent of messages."""
    tokens = _tokenize(_WHITESPACE_CONTROL_PATTERN.sub(r"\1\2", source))
    global_symbols = {
        name: Constant(v)
        for name, v in (_NAMED_LITERALS | dict(constants or {})).items()
    }
    loop_symbols = global_symbols | {
        name: Variable(slot) for slot, name in enumerate(_LOOP_VARIABLES)
    }
    prefix, _, loop_header = _parse_block(tokens, global_symbols, "for")
    if loop_header.split() != ["message", "in", "messages"]:
        raise TemplateError("the loop must be: for message in messages")
    turn = _parse_block(tokens, loop_symbols, "endfor")[0]
    suffix = _parse_block(tokens, global_symbols, "")[0]
    try:
        return TemplateTree(*map(_fold_block, (prefix, turn, suffix)))
    except (TypeError, ArithmeticError) as error:
        raise TemplateError(f"a constant expression fails: {error}") from error


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield (kind, content) tokens.

    The text and output kinds start with a space so that they cannot collide with a keyword.
    """
    for index, part in enumerate(_TAG_PATTERN.split(source)):
        if index % 3 == 0:
            if "{{" in part or "{%" in part:
                raise TemplateError(f"a tag is not closed in {part!r}")
            yield " text", part
        elif part is not None:
            keyword, rest = [*part.split(None, 1), "", ""][:2]
            yield (" output", part) if index % 3 == 1 else (keyword or "?", rest)
    yield "", ""


def _parse_block(
    tokens: Iterator[tuple[str, str]], symbols: Mapping, *terminators: str
) -> tuple[list, str, str]:
    """Parse up to one of ``terminators``; return the statements, that keyword and its content."""
    statements = []
    for kind, content in tokens:
        if kind in terminators:
            return statements, kind, content
        if kind == " text":
            statements.append(Emit(Constant(content)))
        elif kind == " output":
            statements.append(Emit(_parse_expression(content, symbols)))
        elif kind == "if":
            statements.append(_parse_conditional(content, tokens, symbols))
        elif kind == "generation":
            statements.append(
                GenerationBlock(_parse_block(tokens, symbols, "endgeneration")[0])
            )
        else:
            break
    raise TemplateError(
        f"expected {terminators[-1] or 'the end'}, found {kind or 'the end'}"
    )


def _parse_conditional(
    test: str, tokens: Iterator[tuple[str, str]], symbols: Mapping
) -> Conditional:
    then, terminator, rest = _parse_block(tokens, symbols, "elif", "else", "endif")
    if terminator == "elif":
        otherwise = [_parse_conditional(rest, tokens, symbols)]
    else:
        otherwise = (
            _parse_block(tokens, symbols, "endif")[0] if terminator == "else" else []
        )
    return Conditional(_parse_expression(test, symbols), then, otherwise)


def _parse_expression(text: str, symbols: Mapping):
    try:
        return _convert_ast_node(ast.parse(f"({text})", mode="eval").body, symbols)
    except (SyntaxError, RecursionError) as error:
        raise TemplateError(f"not an expression: {text!r}") from error


def _convert_ast_node(node: ast.expr, symbols: Mapping):
    def build_call(function: Callable, *operands: ast.expr) -> Call:
        return Call(
            function, tuple(_convert_ast_node(operand, symbols) for operand in operands)
        )

    match node:
        case ast.Constant(value=str() | int() | None):
            return Constant(node.value)
        case ast.Name() | ast.Attribute() if ast.unparse(node) in symbols:
            return symbols[ast.unparse(node)]
        case ast.Tuple(elts=items) | ast.List(elts=items):
            return build_call(lambda *values: values, *items)
        case ast.UnaryOp(op=op, operand=operand) if type(op) in _OPERATORS:
            return build_call(_OPERATORS[type(op)], operand)
        case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]):
            if type(op) in _OPERATORS:
                return build_call(_OPERATORS[type(op)], left, right)
        case ast.Call(ast.Name(id=name), [argument], []) if name in _FUNCTIONS:
            return build_call(_FUNCTIONS[name], argument)
        case ast.IfExp(test, then, otherwise):
            return Conditional(
                *[_convert_ast_node(part, symbols) for part in (test, then, otherwise)]
            )
        case ast.BoolOp(op, operands):
            parts = tuple(_convert_ast_node(operand, symbols) for operand in operands)
            return ShortCircuit(isinstance(op, ast.Or), parts)
    raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")


def _fold_constants(node):
    match node:
        case Call(function, arguments):
            arguments = tuple(map(_fold_constants, arguments))
            if all(isinstance(argument, Constant) for argument in arguments):
                return Constant(function(*[argument.value for argument in arguments]))
            return Call(function, arguments)
        case Conditional(test, then, otherwise):
            if isinstance(test := _fold_constants(test), Constant):
                return _fold_constants(then if test.value else otherwise)
            return Conditional(test, _fold_constants(then), _fold_constants(otherwise))
        case ShortCircuit(decisive, operands):
            reachable = []
            for last in map(_fold_constants, operands):
                reachable.append(last)
                if isinstance(last, Constant) and bool(last.value) == decisive:
                    break
            non_constant = [
                part for part in reachable[:-1] if not isinstance(part, Constant)
            ]
            return (
                ShortCircuit(decisive, (*non_constant, last)) if non_constant else last
            )
    return node


def _fold_block(statements: list) -> list:
    """Fold a block's constants, removing dead branches and merging adjacent literal text."""
    result = []
    for statement in (
        folded for original in statements for folded in _fold_statement(original)
    ):
        match result[-1:], statement:
            case [Emit(Constant(previous_text))], Emit(Constant(text)):
                result[-1] = Emit(Constant(previous_text + text))
            case _:
                result.append(statement)
    return result


def _fold_statement(statement) -> list:
    match statement:
        case Emit(value):
            if not isinstance(value := _fold_constants(value), Constant):
                return [Emit(value)]
            return [Emit(Constant(text))] if (text := _stringify(value.value)) else []
        case Conditional(test, then, otherwise):
            if isinstance(test := _fold_constants(test), Constant):
                return _fold_block(then if test.value else otherwise)
            return [Conditional(test, _fold_block(then), _fold_block(otherwise))]
    return [GenerationBlock(_fold_block(statement.body))]


def _stringify(value: Any) -> str:
    return "" if value is None else str(value)


def _compile_expression(node) -> Callable[[tuple], Any]:
    match node:
        case Constant(value):
            return lambda scope: value
        case Variable(slot):
            return lambda scope: scope[slot]
        case Call(function, arguments):
            parts = [_compile_expression(argument) for argument in arguments]
            return lambda scope: function(*[part(scope) for part in parts])
        case ShortCircuit(decisive, operands):
            return partial(
                _evaluate_short_circuit,
                decisive,
                [_compile_expression(operand) for operand in operands],
            )
    test, then, otherwise = map(
        _compile_expression, (node.test, node.then, node.otherwise)
    )
    return lambda scope: then(scope) if test(scope) else otherwise(scope)


def _evaluate_short_circuit(
    decisive: bool, parts: list[Callable[[tuple], Any]], scope: tuple
) -> Any:
    for part in parts:
        if bool(value := part(scope)) == decisive:
            break
    return value


def _compile_block(statements: list) -> Callable[[tuple, RenderedText], None]:
    steps = [_compile_statement(statement) for statement in statements]

    def render_block(scope: tuple, output: RenderedText) -> None:
        for step in steps:
            step(scope, output)

    return render_block


def _compile_statement(statement) -> Callable[[tuple, RenderedText], None]:
    if isinstance(statement, Conditional):
        test = _compile_expression(statement.test)
        then = _compile_block(statement.then)
        otherwise = _compile_block(statement.otherwise)
        return lambda scope, output: (then if test(scope) else otherwise)(scope, output)

    if isinstance(statement, GenerationBlock):
        body = _compile_block(statement.body)

        def render_generation_block(scope: tuple, output: RenderedText) -> None:
            start = output.length
            num_prior_spans = len(output.spans)
            body(scope, output)
            output.spans[num_prior_spans:] = [(start, output.length)]

        return render_generation_block

    evaluate = _compile_expression(statement.value)

    def emit(scope: tuple, output: RenderedText) -> None:
        output.parts.append(text := _stringify(evaluate(scope)))
        output.length += len(text)

    return emit
