"""Grammar and parser for the chat template language.

    {{ expression }}                                 outputs a value
    {% if e %} {% elif e %} {% else %} {% endif %}   renders a branch conditionally
    {% set name = e %}                               binds a variable for the rest of its block
    {% for name in messages %} {% endfor %}          loops over messages, at most once per template
    {% generation %} {% endgeneration %}             includes its output in the loss mask
    {# comment #}

A ``-`` just inside a tag's delimiters strips the whitespace on that side. Expressions are a subset
of Python's: literals, names, ``a.field``, ``+ - %``, comparisons, ``in``, ``and or not``,
``a if c else b``, lists, and calls to the functions in ``templates.FUNCTIONS``. Inside the loop,
``loop`` has the fields ``index``, ``first``, ``last`` and ``previous``.
"""

import ast
import re
from collections.abc import Iterator
from typing import NamedTuple


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported construct."""


class Output(NamedTuple):
    """Output the value of an expression. Literal text is represented as a constant."""

    value: ast.expr


class If(NamedTuple):
    """Render one of two blocks, depending on a condition."""

    test: ast.expr
    then: "Block"
    otherwise: "Block"


class Let(NamedTuple):
    """Render a block with a name bound to a value."""

    name: str
    value: ast.expr
    body: "Block"


class ForEachMessage(NamedTuple):
    """Render a block once per message."""

    name: str
    body: "Block"


class Generation(NamedTuple):
    """Render a block and include its output in the loss mask."""

    body: "Block"


Node = Output | If | Let | ForEachMessage | Generation
Block = tuple[Node, ...]

_CODE_PATTERN = r"""((?:"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|[^"'])*?)"""
_TAG_END_RES = {
    "{": re.compile(_CODE_PATTERN + r"(?:-\}\}\s*|\}\})", re.DOTALL),
    "%": re.compile(_CODE_PATTERN + r"(?:-%\}\s*|%\})", re.DOTALL),
    "#": re.compile(r"(.*?)(?:-#\}\s*|#\})", re.DOTALL),
}
_TAG_START_RE = re.compile(r"\s*\{([{%#])-|\{([{%#])")
_TEXT = "<text>"
_VALUE = "<value>"
_END = "<the end>"

_Tokens = Iterator[tuple[str, str]]


def parse(source: str) -> Block:
    """Parse a template into a syntax tree."""
    tokens = list(_tokenize(source))
    if sum(keyword == "for" for keyword, _ in tokens) > 1:
        raise TemplateError("a template may go through the messages only once")
    return _parse_block(iter(tokens), _END)[0]


def _tokenize(source: str) -> _Tokens:
    position = 0
    while tag_start := _TAG_START_RE.search(source, position):
        yield _TEXT, source[position : tag_start.start()]
        tag_type = tag_start[1] or tag_start[2]
        tag = _TAG_END_RES[tag_type].match(source, tag_start.end())
        if not tag:
            raise TemplateError(f"the tag at offset {tag_start.start()} is not closed")
        if tag_type == "{":
            yield _VALUE, tag[1]
        elif tag_type == "%":
            yield re.fullmatch(r"(\w*)\s*(.*)", tag[1].strip(), re.DOTALL).groups()
        position = tag.end()
    yield _TEXT, source[position:]
    yield _END, ""


def _parse_block(tokens: _Tokens, *end_keywords: str) -> tuple[Block, tuple[str, str]]:
    """Parse up to one of ``end_keywords`` and return the nodes and the terminating token."""
    nodes: list[Node] = []
    while (token := next(tokens))[0] not in end_keywords:
        keyword, content = token
        if keyword == _TEXT:
            nodes.append(Output(ast.Constant(content)))
        elif keyword == _VALUE:
            nodes.append(Output(_parse_expression(content)))
        elif keyword == "if":
            nodes.append(_parse_if(content, tokens))
        elif keyword == "generation" and not content:
            nodes.append(Generation(_parse_block(tokens, "endgeneration")[0]))
        elif keyword == "for" and (
            header := re.fullmatch(r"(\w+)\s+in\s+messages", content)
        ):
            nodes.append(ForEachMessage(header[1], _parse_block(tokens, "endfor")[0]))
        elif keyword == "set" and (
            header := re.fullmatch(r"(\w+)\s*=(.*)", content, re.DOTALL)
        ):
            body, end_token = _parse_block(tokens, *end_keywords)
            return (
                *nodes,
                Let(header[1], _parse_expression(header[2]), body),
            ), end_token
        else:
            unexpected = f"{keyword} {content}".strip()
            raise TemplateError(
                f"found '{unexpected}' where {' or '.join(end_keywords)} may follow"
            )
    return tuple(nodes), token


def _parse_if(condition: str, tokens: _Tokens) -> If:
    then, (end_keyword, content) = _parse_block(tokens, "elif", "else", "endif")
    otherwise: Block = ()
    if end_keyword == "elif":
        otherwise = (_parse_if(content, tokens),)
    elif end_keyword == "else":
        otherwise = _parse_block(tokens, "endif")[0]
    return If(_parse_expression(condition), then, otherwise)


def _parse_expression(code: str) -> ast.expr:
    try:
        return ast.parse(f"({code.strip()})" if code.strip() else "", mode="eval").body
    except SyntaxError as error:
        raise TemplateError(f"'{code.strip()}' is not an expression") from error
