"""Parser and constant folding for the chat template language.

    {{ expression }}                             {# a comment #}
    {% set name = expression %}                  {% generation %} ... {% endgeneration %}
    {% for message in messages %} ... {% endfor %}
    {% if test %} ... {% elif test %} ... {% else %} ... {% endif %}

A ``-`` just inside a tag strips the whitespace on that side. Expressions support literals, variables, field
access, ``+ - %``, comparisons, ``in``, ``and or not``, ``a if test else b`` and calls to ``FUNCTIONS``.

The grammar acts as the sandbox: any other syntax is rejected, field access is a dictionary lookup and never
reads a Python attribute, and the only loop is the required top-level loop over the messages.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported construct."""


FUNCTIONS = {
    "length": len,
    "lower": str.lower,
    "string": str,
    "title": str.title,
    "trim": str.strip,
    "upper": str.upper,
}

_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda number, divisor: operator.index(number) % divisor,
    ast.USub: operator.neg,
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
}
_KEYWORDS = {"true": True, "false": False, "none": None}
_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.DOTALL)


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Variable:
    name: str


@dataclass(frozen=True)
class Apply:
    function: Callable
    arguments: tuple


@dataclass(frozen=True)
class ConditionalExpression:
    """A ternary expression that evaluates only the selected branch."""

    test: object
    then: object
    otherwise: object


@dataclass(frozen=True)
class Emit:
    value: object


@dataclass(frozen=True)
class Assign:
    name: str
    value: object


@dataclass(frozen=True)
class IfStatement:
    test: object
    then: tuple
    otherwise: tuple


@dataclass(frozen=True)
class MessageLoop:
    name: str
    body: tuple


@dataclass(frozen=True)
class GenerationBlock:
    """A block whose output the model is trained to generate."""

    body: tuple


def parse(source: str) -> tuple:
    """Parse a template into a tuple of statements."""
    body, _ = _parse_block(_tokenize(source), closers=())
    if sum(isinstance(statement, MessageLoop) for statement in body) != 1:
        raise TemplateError("A template needs exactly one loop over the messages.")
    return body


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield ``(kind, content)`` tokens, where ``kind`` is a tag's opening delimiter or ``text``."""
    parts = ["", *_TAG.split(source), ""]
    for prev_tag, text, next_tag in zip(parts[::2], parts[1::2], parts[2::2]):
        if unclosed := re.search(r"\{[{%#]", text):
            raise TemplateError(f"{unclosed[0]} is never closed.")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        yield "text", text.rstrip() if next_tag[2:3] == "-" else text
        if next_tag[:2] in ("{{", "{%"):
            yield next_tag[:2], next_tag[2:-2].removeprefix("-").removesuffix(
                "-"
            ).strip()


def _parse_block(
    tokens: Iterator[tuple[str, str]], closers: tuple[str, ...]
) -> tuple[tuple, tuple[str, str]]:
    """Parse up to a tag in ``closers``, returning the statements and that tag's keyword and argument."""
    body = []
    for kind, content in tokens:
        if kind != "{%":
            body.append(
                Emit(
                    Constant(content) if kind == "text" else _parse_expression(content)
                )
            )
            continue
        keyword, argument = [*content.split(maxsplit=1), "", ""][:2]
        if keyword in closers:
            return tuple(body), (keyword, argument)
        if keyword == "if":
            body.append(_parse_if(argument, tokens))
        elif keyword == "generation" and not argument:
            body.append(GenerationBlock(_parse_block(tokens, ("endgeneration",))[0]))
        elif keyword == "set" and (
            match := re.fullmatch(r"(\w+)\s*=(.+)", argument, re.DOTALL)
        ):
            body.append(Assign(match[1], _parse_expression(match[2])))
        elif (
            keyword == "for"
            and not closers
            and (match := re.fullmatch(r"(\w+)\s+in\s+messages", argument))
        ):
            body.append(MessageLoop(match[1], _parse_block(tokens, ("endfor",))[0]))
        else:
            raise TemplateError(f"Unexpected tag: {content}")
    if closers:
        raise TemplateError(f"{closers[-1]} is missing.")
    return tuple(body), ("", "")


def _parse_if(test: str, tokens: Iterator[tuple[str, str]]) -> IfStatement:
    then, (keyword, argument) = _parse_block(tokens, ("elif", "else", "endif"))
    if keyword == "elif":
        return IfStatement(
            _parse_expression(test), then, (_parse_if(argument, tokens),)
        )
    return IfStatement(
        _parse_expression(test),
        then,
        _parse_block(tokens, ("endif",))[0] if keyword == "else" else (),
    )


def _parse_expression(source: str):
    try:
        return _translate_ast(ast.parse(source.strip(), mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"Not an expression: {source}") from error


def _translate_ast(node: ast.AST):
    """Convert an allowlisted Python AST node to a template expression without evaluating it. Reject all others."""
    match node:
        case ast.Constant(str() | int() | None as value):
            return Constant(value)
        case ast.Name(name):
            return Constant(_KEYWORDS[name]) if name in _KEYWORDS else Variable(name)
        case ast.Attribute(record, field) | ast.Subscript(
            record, ast.Constant(str(field))
        ) if (field[:1] != "_"):
            return Apply(dict.__getitem__, (_translate_ast(record), Constant(field)))
        case ast.List(items) | ast.Tuple(items):
            return Apply(lambda *values: values, tuple(map(_translate_ast, items)))
        case ast.Call(ast.Name(name), [argument], []) if name in FUNCTIONS:
            return Apply(FUNCTIONS[name], (_translate_ast(argument),))
        case ast.UnaryOp(op, operand) if type(op) in _OPERATORS:
            return Apply(_OPERATORS[type(op)], (_translate_ast(operand),))
        case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
            type(op) in _OPERATORS
        ):
            return Apply(
                _OPERATORS[type(op)], (_translate_ast(left), _translate_ast(right))
            )
        case ast.IfExp(test, then, otherwise):
            return ConditionalExpression(
                _translate_ast(test), _translate_ast(then), _translate_ast(otherwise)
            )
        case ast.BoolOp(op, [head, *tail]):
            first = _translate_ast(head)
            rest = _translate_ast(ast.BoolOp(op, tail) if tail[1:] else tail[0])
            return (
                ConditionalExpression(first, rest, first)
                if isinstance(op, ast.And)
                else ConditionalExpression(first, first, rest)
            )
    raise TemplateError(f"Not allowed in a template: {ast.unparse(node)}")


def fold_constants(body: tuple, constants: Mapping[str, object]) -> tuple:
    """Propagate and fold constants, eliminate dead branches and merge adjacent literal output."""
    bindings, folded = dict(constants), []
    pending = list(reversed(body))
    while pending:
        match statement := pending.pop():
            case Emit(value):
                _append_output(folded, _fold_expression(value, bindings))
            case IfStatement(test, then, otherwise):
                test = _fold_expression(test, bindings)
                if isinstance(test, Constant):
                    pending.extend(reversed(then if test.value else otherwise))
                    continue
                folded.append(
                    IfStatement(
                        test,
                        fold_constants(then, bindings),
                        fold_constants(otherwise, bindings),
                    )
                )
            case MessageLoop(name, inner):
                unshadowed = {
                    key: value
                    for key, value in bindings.items()
                    if key not in (name, "loop")
                }
                folded.append(MessageLoop(name, fold_constants(inner, unshadowed)))
            case GenerationBlock(inner):
                folded.append(GenerationBlock(fold_constants(inner, bindings)))
            case Assign(name, value):
                folded.append(Assign(name, value := _fold_expression(value, bindings)))
                if isinstance(value, Constant):
                    bindings[name] = value.value
                    continue
        for name in _get_assigned_names(statement):
            bindings.pop(name, None)
    return tuple(folded)


def _get_assigned_names(statement) -> set[str]:
    """Return the names a statement may assign. Assignments inside the loop are scoped to one iteration."""
    match statement:
        case Assign(name, _):
            return {name}
        case IfStatement(_, then, otherwise):
            return set().union(*map(_get_assigned_names, then + otherwise))
        case GenerationBlock(inner):
            return set().union(*map(_get_assigned_names, inner))
    return set()


def _append_output(folded: list, value) -> None:
    match value, folded[-1:]:
        case Constant(""), _:
            pass
        case Constant(text), [Emit(Constant(prev_text))]:
            folded[-1] = Emit(Constant(f"{prev_text}{text}"))
        case _:
            folded.append(Emit(value))


def _fold_expression(expression, bindings: Mapping[str, object]):
    match expression:
        case Variable(name) if name in bindings:
            return Constant(bindings[name])
        case Apply(function, arguments):
            arguments = tuple(
                _fold_expression(argument, bindings) for argument in arguments
            )
            if not all(isinstance(argument, Constant) for argument in arguments):
                return Apply(function, arguments)
            try:
                return Constant(function(*(argument.value for argument in arguments)))
            except (ArithmeticError, KeyError, TypeError) as error:
                raise TemplateError(f"A constant expression fails: {error}") from error
        case ConditionalExpression(test, then, otherwise):
            test = _fold_expression(test, bindings)
            if isinstance(test, Constant):
                return _fold_expression(then if test.value else otherwise, bindings)
            return ConditionalExpression(
                test,
                _fold_expression(then, bindings),
                _fold_expression(otherwise, bindings),
            )
    return expression
