"""Fault-tolerant HTML parser that builds a tree of block elements with text runs as leaves."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

TEXT = "#text"

# The HTML elements that start a new block of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre search section summary table tbody td tfoot th thead tr ul".split()
)
# Void elements, elements whose content is not page text, and form controls.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_FORM_CONTROL_TAGS = frozenset({"button", "input", "select", "textarea"})
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Start tag -> (open elements it implicitly closes, containers that limit the search scope).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
_NAMING_ATTRIBUTES = frozenset({"id", "class", "role", "itemprop", "aria-label"})
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Node:
    """A block element or a text run.

    Attributes:
        tag: The element's tag name, or ``TEXT``.
        parent: The index of the parent node. The root is its own parent.
        end: The exclusive end index of the node's subtree.
        names: The element's id, classes and role. Text nodes use those of their inline elements.
        text: For text nodes, the text with character references decoded and whitespace collapsed.
        link_chars: For text nodes, the approximate number of characters inside links.
        starts_marked: Whether a text node starts in an inline element, e.g. a bold author name.
        controls: The number of form controls directly inside the element.
    """

    tag: str
    parent: int
    end: int = 0
    names: str = ""
    text: str = ""
    link_chars: int = 0
    starts_marked: bool = False
    controls: int = 0


@dataclass
class Page:
    """A parsed page: its title and its nodes in document order."""

    title: str = ""
    nodes: list[Node] = field(default_factory=lambda: [Node("body", 0)])


def parse_page(html: str) -> Page:
    """Parse HTML into a tree of visible blocks and text, with no limit on nesting depth.

    A single ``<br>`` is treated as whitespace; two in a row end a text run, like a block element.
    """
    builder = _TreeBuilder()
    builder.feed(html.removeprefix("\ufeff"))
    builder.close()
    return builder.page


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea")

    def __init__(self) -> None:
        super().__init__()
        self.page = Page()
        self._stack: list[str] = []
        self._places: dict[str, list[int]] = defaultdict(list)
        # Open block elements as (stack index, node index) pairs.
        self._blocks = [(-1, 0)]
        self._hidden_from: int | None = None
        self._run: list[str] = []
        self._run_names: list[str] = []
        self._link_chars = 0
        self._after_break = self._starts_marked = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _FORM_CONTROL_TAGS and self._hidden_from is None:
            self.page.nodes[self._blocks[-1][1]].controls += 1
        if tag in ("br", "hr"):
            self._break_line(ends_run=tag == "hr" or self._after_break)
        if tag == "body":
            self._close(self._innermost("title"))
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        self._end_implied(tag)
        stack_index = len(self._stack)
        self._stack.append(tag)
        self._places[tag].append(stack_index)
        if self._hidden_from is not None:
            return
        names = " ".join(
            value for key, value in attrs if value and key in _NAMING_ATTRIBUTES
        )
        if tag in _IGNORED_TAGS or any(
            _is_hidden_attribute(*attribute) for attribute in attrs
        ):
            self._hidden_from = stack_index
        elif tag in _BLOCK_TAGS or "-" in tag and not self._places["p"]:
            self._end_run()
            self.page.nodes.append(Node(tag, self._blocks[-1][1], names=names))
            self._blocks.append((stack_index, len(self.page.nodes) - 1))
        elif names:
            self._run_names.append(names)

    def handle_endtag(self, tag: str) -> None:
        stack_index = (
            self._innermost(*_HEADING_TAGS)
            if tag in _HEADING_TAGS
            else self._innermost(tag)
        )
        # An inline end tag must not close a block that was opened inside the inline element.
        if tag in _BLOCK_TAGS or "-" in tag or stack_index > self._blocks[-1][0]:
            self._close(stack_index)
        elif stack_index >= 0:
            self._places[tag].pop()

    def handle_data(self, data: str) -> None:
        if self._hidden_from is None:
            if not self._run:
                if data.isspace():
                    return
                self._starts_marked = len(self._stack) - 1 > self._blocks[-1][0]
            self._run.append(data)
            self._after_break &= data.isspace()
            if self._places["a"]:
                self._link_chars += len(data.strip())
        elif self._stack[self._hidden_from] == "title" and not self.page.title:
            self.page.title = " ".join(data.split())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # Discard a truncated trailing tag or comment so it is not emitted as text.
        if re.match(r"<[A-Za-z!/?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._close(0)
        self._end_run()
        self.page.nodes[0].end = len(self.page.nodes)

    def _innermost(self, *tags: str) -> int:
        return max(
            [self._places[tag][-1] for tag in tags if self._places[tag]], default=-1
        )

    def _end_implied(self, tag: str) -> None:
        if tag == "a":
            self.handle_endtag("a")
        elif tag in _BLOCK_TAGS:
            paragraph_index = self._innermost(
                "p", *(_HEADING_TAGS if tag == "p" or tag in _HEADING_TAGS else ())
            )
            if paragraph_index >= (self._hidden_from or 0):
                self._close(paragraph_index)
            if tag in _IMPLIED_END_TAGS:
                element_index, container_index = (
                    self._innermost(*tags) for tags in _IMPLIED_END_TAGS[tag]
                )
                if element_index > container_index:
                    self._close(element_index)

    def _close(self, stack_index: int) -> None:
        """Close the element at ``stack_index``, if any, and all of its open descendants."""
        while 0 <= stack_index < len(self._stack):
            tag_indices = self._places[self._stack.pop()]
            top = len(self._stack)
            if tag_indices and tag_indices[-1] == top:
                tag_indices.pop()
            if self._hidden_from == top:
                self._hidden_from = None
            if self._blocks[-1][0] == top:
                self._end_run()
                self.page.nodes[self._blocks.pop()[1]].end = len(self.page.nodes)

    def _break_line(self, ends_run: bool) -> None:
        if self._hidden_from is None:
            self._run.append(" ")
            self._after_break = True
            if ends_run:
                self._end_run()

    def _end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            parent_and_end = (self._blocks[-1][1], len(self.page.nodes) + 1)
            names = " ".join(self._run_names)
            link_chars = min(self._link_chars, len(text))
            self.page.nodes.append(
                Node(
                    TEXT, *parent_and_end, names, text, link_chars, self._starts_marked
                )
            )
        self._run, self._run_names, self._link_chars, self._after_break = (
            [],
            [],
            0,
            False,
        )


def _is_hidden_attribute(key: str, value: str | None) -> bool:
    if key == "style":
        return bool(_HIDDEN_STYLE_RE.search(value or ""))
    return key == "hidden" or (key, value) == ("aria-hidden", "true")
