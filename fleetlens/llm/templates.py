"""Compile chat templates into Python closures.

A template is parsed (see ``template_syntax``), its constants are folded, and each remaining node
is compiled to a closure. Nothing is ever passed to ``eval``. Templates are sandboxed because only
the constructs below can be compiled: field access looks up a key in a plain dictionary, never an
attribute, and only the functions in ``FUNCTIONS`` can be called.
"""

import ast
import operator
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain, pairwise
from typing import NamedTuple

from fleetlens.llm.template_syntax import (
    Block,
    ForEachMessage,
    Generation,
    If,
    Let,
    Node,
    Output,
    TemplateError,
    parse,
)

FUNCTIONS = {"trim": str.strip, "lower": str.lower, "upper": str.upper, "length": len}

# A piece of rendered text, and whether it is included in the loss mask.
Fragment = tuple[str, bool]

# Sentinels emitted around the loop's output to separate it from the template's prefix and suffix.
_LOOP_START, _LOOP_END = object(), object()
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    # Require an integer on the left: string formatting with % could produce unbounded output.
    ast.Mod: lambda left, right: operator.index(left) % right,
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


class Turns(NamedTuple):
    """A contiguous slice of a conversation's messages, by default the whole conversation.

    Attributes:
        messages: The messages in the slice. Iterated once, with at most three held at a time.
        skipped: The number of messages before the slice.
        previous: The message immediately before the slice.
        reach_end: Whether the slice extends to the end of the conversation.
    """

    messages: Iterable[dict]
    skipped: int = 0
    previous: dict | None = None
    reach_end: bool = True


def compile_template(
    source: str, constants: Mapping[str, object] | None = None
) -> Callable[[Turns], Iterator[Fragment]]:
    """Compile a template into a function that renders turns as fragments.

    Concatenating the output of consecutive slices equals rendering the whole conversation.

    Raises ``TemplateError`` for a malformed template, an unknown name or a forbidden construct.
    """
    constants = dict(constants or {})
    tree = parse(source)
    # Compile the unoptimized tree first to report errors in branches that constant folding removes.
    _compile_block(tree, frozenset(constants), False)
    run = _compile_block(fold_constants(tree, constants), frozenset(), False)

    def render(turns: Turns) -> Iterator[Fragment]:
        should_emit = not turns.skipped
        for fragment in run({}, turns):
            if fragment is _LOOP_START or fragment is _LOOP_END:
                should_emit = fragment is _LOOP_START or turns.reach_end
            elif should_emit:
                yield fragment

    return render


def fold_constants(block: Block, constants: Mapping[str, object]) -> Block:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent literal text."""
    folded: list[Node] = []
    for node in chain.from_iterable(_fold_node(node, constants) for node in block):
        match folded[-1:], node:
            case _, Output(ast.Constant("")):
                pass
            case [Output(ast.Constant(previous_text))], Output(ast.Constant(text)):
                folded[-1] = Output(ast.Constant(previous_text + text))
            case _:
                folded.append(node)
    return tuple(folded)


def _fold_node(node: Node, constants: Mapping[str, object]) -> Block:
    def exclude_constants(*names: str) -> dict[str, object]:
        return {name: value for name, value in constants.items() if name not in names}

    match node:
        case Output(value):
            value = _fold_expression(value, constants)
            is_constant = isinstance(value, ast.Constant)
            return (
                Output(ast.Constant(_as_text(value.value)) if is_constant else value),
            )
        case If(test, then, otherwise):
            test = _fold_expression(test, constants)
            if isinstance(test, ast.Constant):
                return fold_constants(then if test.value else otherwise, constants)
            return (
                If(
                    test,
                    fold_constants(then, constants),
                    fold_constants(otherwise, constants),
                ),
            )
        case Let(name, value, body):
            value = _fold_expression(value, constants)
            if isinstance(value, ast.Constant):
                return fold_constants(body, {**constants, name: value.value})
            return (Let(name, value, fold_constants(body, exclude_constants(name))),)
        case ForEachMessage(name, body):
            return (
                ForEachMessage(
                    name, fold_constants(body, exclude_constants(name, "loop"))
                ),
            )
        case Generation(body):
            return (Generation(fold_constants(body, constants)),)


def _fold_expression(node: ast.expr, constants: Mapping[str, object]) -> ast.expr:
    if isinstance(node, ast.Name):
        return ast.Constant(constants[node.id]) if node.id in constants else node
    operands: list[ast.expr] = []

    def visit(child: object) -> object:
        if isinstance(child, list):
            return [visit(item) for item in child]
        if not isinstance(child, ast.expr):
            return child
        operands.append(_fold_expression(child, constants))
        return operands[-1]

    fields = {
        name: value if name == "func" else visit(value)
        for name, value in ast.iter_fields(node)
    }
    node = type(node)(**fields)
    if isinstance(node, ast.IfExp) and isinstance(node.test, ast.Constant):
        return node.body if node.test.value else node.orelse
    if not all(isinstance(operand, ast.Constant) for operand in operands):
        return node
    try:
        return ast.Constant(_compile_expression(node, frozenset())({}))
    except (TypeError, ZeroDivisionError):
        # Defer the error to render time, since the expression may be in a branch that never runs.
        return node


def _compile_block(block: Block, names: frozenset[str], masked: bool) -> Callable:
    renderers = [_compile_node(node, names, masked) for node in block]

    def render_block(scope: dict, turns: Turns) -> Iterator:
        for render_node in renderers:
            yield from render_node(scope, turns)

    return render_block


def _compile_node(node: Node, names: frozenset[str], masked: bool) -> Callable:
    match node:
        case Output(value):
            evaluate = _compile_expression(value, names)
            return lambda scope, _: ((_as_text(evaluate(scope)), masked),)
        case If(test, then, otherwise):
            test_fn = _compile_expression(test, names)
            then_fn, else_fn = (
                _compile_block(branch, names, masked) for branch in (then, otherwise)
            )
            return lambda scope, turns: (then_fn if test_fn(scope) else else_fn)(
                scope, turns
            )
        case Let(name, value, body):
            evaluate, render = _compile_expression(value, names), _compile_block(
                body, names | {name}, masked
            )
            return lambda scope, turns: render({**scope, name: evaluate(scope)}, turns)
        case ForEachMessage(name, body):
            return _compile_loop(
                name, _compile_block(body, names | {name, "loop"}, masked)
            )
        case Generation(body):
            return _compile_block(body, names, True)


def _compile_loop(name: str, render_body: Callable) -> Callable:
    def render_loop(scope: dict, turns: Turns) -> Iterator:
        yield _LOOP_START
        previous = turns.previous
        message_pairs = pairwise(chain(turns.messages, [None]))
        for index, (message, next_message) in enumerate(message_pairs, turns.skipped):
            boundary_flags = {
                "first": index == 0,
                "last": next_message is None and turns.reach_end,
            }
            loop = {"index": index, "previous": previous, **boundary_flags}
            yield from render_body({**scope, name: message, "loop": loop}, turns)
            previous = message
        yield _LOOP_END

    return render_loop


def _compile_expression(
    node: ast.expr, names: frozenset[str]
) -> Callable[[dict], object]:
    def compile_children(*children: ast.expr) -> list[Callable[[dict], object]]:
        return [_compile_expression(child, names) for child in children]

    def compile_call(
        function: Callable, *children: ast.expr
    ) -> Callable[[dict], object]:
        evaluators = compile_children(*children)
        return lambda scope: function(*[evaluate(scope) for evaluate in evaluators])

    match node:
        case ast.Constant(value):
            return lambda _: value
        case ast.Name(name) if name in names:
            return operator.itemgetter(name)
        case ast.Attribute(obj, field) if not field.startswith("_"):
            return compile_call(
                lambda value: value.get(field) if type(value) is dict else None, obj
            )
        case ast.List(items) | ast.Tuple(items):
            return compile_call(lambda *values: values, *items)
        case ast.UnaryOp(op, operand) if type(op) in _OPERATORS:
            return compile_call(_OPERATORS[type(op)], operand)
        case ast.BinOp(a, op, b) | ast.Compare(a, [op], [b]) if type(op) in _OPERATORS:
            return compile_call(_OPERATORS[type(op)], a, b)
        case ast.Call(ast.Name(name), [argument], []) if name in FUNCTIONS:
            return compile_call(FUNCTIONS[name], argument)
        case ast.IfExp(test, then, otherwise):
            test_fn, then_fn, else_fn = compile_children(test, then, otherwise)
            return lambda scope: then_fn(scope) if test_fn(scope) else else_fn(scope)
        case ast.BoolOp(op, [first, *others]):
            rest = others[0] if len(others) == 1 else ast.BoolOp(op, others)
            left_fn, right_fn = compile_children(first, rest)
            if isinstance(op, ast.And):
                return lambda scope: left_fn(scope) and right_fn(scope)
            return lambda scope: left_fn(scope) or right_fn(scope)
    raise TemplateError(
        f"'{ast.unparse(node)}' is unknown or not allowed in a template"
    )


def _as_text(value: object) -> str:
    return "" if value is None else str(value)
