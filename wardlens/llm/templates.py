"""Compile chat templates into closures that render conversations. See ``template_syntax``."""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from wardlens.llm.template_syntax import (
    Apply,
    Assign,
    IfStatement,
    ConditionalExpression,
    Constant,
    MessageLoop,
    Emit,
    GenerationBlock,
    TemplateError,
    Variable,
    fold_constants,
    parse,
)

_ESCAPED = re.compile(r"&#(\d+);", re.ASCII)


def make_escaper(controls: Sequence[str]) -> Callable[[str], str]:
    """Return a function that escapes each control string by replacing its first character with ``&#code;``.

    A partial control string at the end of the text is also escaped, since subsequent output could
    complete it.
    """
    if any(
        len(control) < 2 or control[0] in "&#;0123456789" or "&" in control
        for control in controls
    ):
        raise TemplateError(
            "A control string has two characters or more, and cannot overlap an escape."
        )
    prefixes = {control[:end] for control in controls for end in range(1, len(control))}
    unsafe_patterns = [
        *map(re.escape, ["&#", *controls]),
        *(re.escape(prefix) + r"\Z" for prefix in sorted(prefixes)),
    ]
    first_chars = re.escape("&" + "".join(control[0] for control in controls))
    pattern = re.compile(
        f"[{first_chars}](?<=(?={'|'.join(unsafe_patterns)}).)", re.DOTALL
    )
    return lambda text: pattern.sub(lambda match: f"&#{ord(match[0])};", text)


def unescape(text: str) -> str:
    """Reverse the escaping applied by any function from ``make_escaper``."""
    return _ESCAPED.sub(lambda match: chr(int(match[1])), text)


@dataclass
class _RenderContext:
    """The messages being rendered, their position in the conversation, and the accumulated output."""

    messages: Sequence[dict]
    first: int
    total: int
    silent: bool
    texts: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        if not self.silent:
            self.texts.append(text)
            self.length += len(text)


@dataclass(frozen=True)
class ChatTemplate:
    """A template's source, the control strings to escape against injection, and its named constants.

    Each message exposes ``role`` and ``text``, both already escaped. ``loop`` exposes ``index`` (zero-based),
    ``length``, ``first`` and ``last``.
    """

    source: str
    controls: Sequence[str]
    constants: Mapping[str, object] = field(default_factory=dict)

    def compile(self) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
        """Compile to ``render(turns, first=0, total=None)``, which returns the text and its generation spans.

        Turns are ``(role, text)`` pairs, and spans are half-open code point ranges. To render a conversation
        in chunks, pass the chunk's starting index as ``first`` and the conversation's turn count as ``total``.
        Concatenating the rendered chunks gives the full conversation.
        """
        constants = dict(self.constants)
        escape = make_escaper(self.controls)
        run = _compile_block(
            fold_constants(parse(self.source), constants), set(constants)
        )

        def render(
            turns: Sequence[tuple[str, str]], first: int = 0, total: int | None = None
        ):
            messages = [
                {"role": escape(role), "text": escape(text)} for role, text in turns
            ]
            context = _RenderContext(
                messages,
                first,
                len(turns) if total is None else total,
                silent=first > 0,
            )
            run(dict(constants), context)
            return "".join(context.texts), context.generated

        return render


def _compile_block(
    body: tuple, defined_names: set[str]
) -> Callable[[dict, _RenderContext], None]:
    """Compile a block into one closure. ``defined_names`` holds definitely assigned names and is updated in place."""
    steps = [_compile_statement(statement, defined_names) for statement in body]

    def run(scope: dict, context: _RenderContext) -> None:
        for step in steps:
            step(scope, context)

    return run


def _compile_statement(
    statement, defined_names: set[str]
) -> Callable[[dict, _RenderContext], None]:
    match statement:
        case Emit(expression):
            evaluate = _compile_expression(expression, defined_names)
            return lambda scope, context: context.write(str(evaluate(scope)))
        case Assign(name, expression):
            evaluate = _compile_expression(expression, defined_names)
            defined_names.add(name)
            return lambda scope, context: scope.update({name: evaluate(scope)})
        case IfStatement(expression, then, otherwise):
            condition = _compile_expression(expression, defined_names)
            then_names = set(defined_names)
            else_names = set(defined_names)
            if_true = _compile_block(then, then_names)
            if_false = _compile_block(otherwise, else_names)
            defined_names |= then_names & else_names
            return lambda scope, context: (if_true if condition(scope) else if_false)(
                scope, context
            )
        case GenerationBlock(body):
            return _compile_generation_block(_compile_block(body, defined_names))
        case MessageLoop(name, body):
            return _compile_message_loop(
                name, _compile_block(body, defined_names | {name, "loop"})
            )


def _compile_generation_block(body: Callable) -> Callable[[dict, _RenderContext], None]:
    def run(scope: dict, context: _RenderContext) -> None:
        start = context.length
        n_prior_spans = len(context.generated)
        body(scope, context)
        if not context.silent:
            context.generated[n_prior_spans:] = [(start, context.length)]

    return run


def _compile_message_loop(
    name: str, body: Callable
) -> Callable[[dict, _RenderContext], None]:
    def run(scope: dict, context: _RenderContext) -> None:
        context.silent = False
        for index, message in enumerate(context.messages, context.first):
            loop_flags = {"first": index == 0, "last": index == context.total - 1}
            body(
                scope
                | {
                    name: message,
                    "loop": {"index": index, "length": context.total, **loop_flags},
                },
                context,
            )
        context.silent = context.first + len(context.messages) < context.total

    return run


def _compile_expression(
    expression, defined_names: set[str]
) -> Callable[[dict], object]:
    match expression:
        case Constant(value):
            return lambda scope: value
        case Variable(name):
            if name not in defined_names:
                raise TemplateError(f"{name} is not set.")
            return lambda scope: scope[name]
        case Apply(function, arguments):
            evaluators = [
                _compile_expression(argument, defined_names) for argument in arguments
            ]
            return lambda scope: function(*(evaluate(scope) for evaluate in evaluators))
        case ConditionalExpression(test, then, otherwise):
            condition, if_true, if_false = (
                _compile_expression(part, defined_names)
                for part in (test, then, otherwise)
            )
            return lambda scope: if_true(scope) if condition(scope) else if_false(scope)
