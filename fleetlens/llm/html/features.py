"""Per-node features for the main text extraction model.

Nodes are stored in document order, so each subtree is a contiguous index range. Subtree and
ancestor sums are therefore differences of prefix sums, vectorized over all pages in a batch.
"""

import re
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np

from fleetlens.llm.html.dom import TEXT, Node, Page

# Keywords found in ids, classes, roles and tag names, grouped by the element type they suggest.
HINT_KEYWORDS = {
    "content": "article articlebody blog body content entry main post prose story text",
    "header": "brand head header hdr logo masthead top topbar",
    "navigation": "breadcrumb breadcrumbs crumbs links menu menubar nav navbar navigation pager "
    "pagination skip tabs toc toolbar topnav",
    "footer": "bottom colophon contentinfo copyright foot footer ftr imprint legal",
    "sidebar": "aside complementary more popular rail recommended related side sidebar teaser "
    "trending widget widgets",
    "advert": "ad ads adsense adslot adv advert advertisement advertising adverts banner "
    "commercial offer promo promoted promotion sponsor sponsored",
    "comment": "cmt comment commentlist comments discuss discussion disqus feedback reactions "
    "replies reply respond response responses reviews thread",
    "notice": "alert alertdialog announcement consent cookie cookies dialog disclaimer gdpr login "
    "modal newsletter notice notification overlay paywall popup search signup subscribe",
    "social": "author bio byline follow meta share sharing social tags",
}
# Hints that indicate boilerplate. Headers are excluded as they may contain the article headline.
_BOILERPLATE_HINTS = HINT_KEYWORDS.keys() - {"content", "header"}
_TAG_GROUPS = {
    "run": TEXT,
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "item": "li dd dt",
    "list": "ul ol dl",
    "inset": "blockquote pre figure figcaption",
    "cell": "td th",
    "table": "table tbody thead tr",
    "article": "article",
    "main": "main",
    "header": "header",
    "chrome": "nav aside footer dialog menu",
    "form": "form",
}
# These groups and all ungrouped tags are containers ("boxes") rather than body text elements.
_CONTAINER_GROUPS = ("article", "main", "header", "chrome", "form")
_TAG_TO_GROUP = {
    tag: i for i, tags in enumerate(_TAG_GROUPS.values()) for tag in tags.split()
}
_KEYWORD_TO_BIT = {
    word: 1 << i
    for i, words in enumerate(HINT_KEYWORDS.values())
    for word in words.split()
}
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# State classes such as has-sidebar or comments-open describe an element's context, not its type.
_STATE_CLASS_RE = re.compile(
    r"(?:\b|_)(?:has|with|no|category|tag)[-_]\S+|\S+[-_](?:open|free)\b"
)
_TITLE_PREFIX_CHARS = 30
_LEAD_CHARS = 80
_LAYOUT_TABLE_SHARE = 0.7
_WRAPPER_SHARE = 0.9


class Forest:
    """The nodes of a batch of pages, flattened into arrays with batch-wide indices."""

    def __init__(self, pages: Sequence[Page]):
        self.pages = pages
        self.nodes = [node for page in pages for node in page.nodes]
        node_counts = np.array([len(page.nodes) for page in pages])
        self.roots = np.cumsum(node_counts) - node_counts
        self.page = np.repeat(np.arange(len(pages)), node_counts)
        self.root = self.roots[self.page]
        self.index = np.arange(len(self.nodes))
        self.parent = self.root + [node.parent for node in self.nodes]
        self.end = self.root + [node.end for node in self.nodes]

    def within(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[self.index]

    def before(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the nodes that precede each node on its page."""
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[self.root]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(values) + 1)[:-1])

    def among_children(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's direct children."""
        return np.bincount(
            self.parent, values * (self.parent != self.index), len(values)
        )

    def best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of the top-scoring node on each node's page, taking the first on ties."""
        return np.lexsort((-scores, self.page))[self.root]

    def holds(self, ancestor: np.ndarray, descendant: np.ndarray) -> np.ndarray:
        """Check element-wise whether ``ancestor`` contains or equals ``descendant``."""
        return (ancestor <= descendant) & (descendant < self.end[ancestor])


def compute_node_features(forest: Forest) -> np.ndarray:
    """Return a feature matrix of shape ``(n_features, n_nodes)``."""
    builder = _FeatureBuilder(forest)
    groups = (
        builder.names(),
        builder.densities(),
        builder.ancestry(),
        builder.siblings(),
        builder.place(),
    )
    return np.array([feature for group in groups for feature in group], np.float32)


class _FeatureBuilder:
    """Builds the feature groups. *Prose* is text outside links and nodes flagged as boilerplate."""

    def __init__(self, forest: Forest):
        self.forest = forest
        self.group = self._each(lambda node: _TAG_TO_GROUP.get(node.tag, -1))
        self.tags = {name: self.group == i for i, name in enumerate(_TAG_GROUPS)}
        hint_masks = self._each(lambda node: _hint_bits(node.tag, node.names))
        self.hints = {
            name: hint_masks >> i & 1 == 1 for i, name in enumerate(HINT_KEYWORDS)
        }

        self.own_chars = self._each(lambda node: len(node.text))
        self.own_links = self._each(lambda node: node.link_chars)
        self.warned = self._heeded_warnings()
        self.warnings_above = forest.above(self.warned)
        self.own_prose = (self.own_chars - self.own_links) * (self.warnings_above == 0)

        self.chars, self.prose = forest.within(self.own_chars), forest.within(
            self.own_prose
        )
        self.runs = forest.within(self.tags["run"])
        self.link_density = _safe_ratio(forest.within(self.own_links), self.chars)
        self.prose_share = self._share_of_page(self.prose)
        self.controls = self._per_run(self._each(lambda node: node.controls))
        self.marked_share = self._per_run(self._each(lambda node: node.starts_marked))
        self.depth = forest.above(np.ones(len(forest.nodes)))
        self.box = self._nearest_boxes()

        # Group siblings that share a tag and names, such as the comments in a thread.
        kind_ids: dict[tuple, int] = {}
        sibling_keys = zip(
            forest.parent.tolist(), ((node.tag, node.names) for node in forest.nodes)
        )
        self.kind = np.array(
            [kind_ids.setdefault(key, len(kind_ids)) for key in sibling_keys]
        )

    def names(self) -> list[np.ndarray]:
        """Return features derived from each node's tag and attributes."""
        is_named = self._each(lambda node: bool(node.names))
        return [
            *self.tags.values(),
            *self.hints.values(),
            self.warned,
            is_named[self.box],
        ]

    def densities(self) -> list[np.ndarray]:
        """Return text length and density features for each subtree."""
        forest = self.forest
        outside_header_and_form = (
            forest.above(self.hints["header"] | self.tags["form"]) == 0
        )
        content_prose = forest.within(self.own_prose * outside_header_and_form)
        return [
            self.chars,
            self.runs,
            _safe_ratio(self.chars, self.runs),
            _safe_ratio(self.chars, forest.end - forest.index),
            _safe_ratio(self.prose, self.chars),
            self.link_density,
            self._per_run(2 * self.own_links > self.own_chars),
            self._per_run(self._each(lambda node: "©" in node.text)),
            self._per_run(self.tags["paragraph"]),
            self.marked_share,
            self.controls,
            self._share_of_page(self.chars),
            self.prose_share,
            self._share_of_page(content_prose),
        ]

    def ancestry(self) -> list[np.ndarray]:
        """Return features of each node's ancestors, plus page-level counts of content markers."""
        forest = self.forest
        content_masks = [self.tags["article"], self.hints["content"]]
        layout_masks = [
            self.hints["header"],
            *(self.tags[name] for name in ("main", "chrome", "form")),
        ]
        container_stats = (
            self.runs,
            self.link_density,
            self.prose_share,
            self.controls,
            self.marked_share,
        )
        return [
            self.depth,
            self.group[forest.parent],
            self.warnings_above,
            *map(forest.above, content_masks + layout_masks),
            *(
                forest.within(mask & (self.warnings_above == 0))[forest.root]
                for mask in content_masks
            ),
            *(values[self.box] for values in container_stats),
        ]

    def siblings(self) -> list[np.ndarray]:
        """Return features that compare each node with its siblings."""
        forest, parent = self.forest, self.forest.parent
        n_siblings = forest.among_children(np.ones(len(parent)))[parent]
        next_sibling = np.where(
            forest.end < forest.end[parent], forest.end, forest.index
        )
        n_same_kind = np.bincount(self.kind)[self.kind]
        return [
            n_siblings,
            n_same_kind,
            n_same_kind[self.box],
            _safe_ratio(
                forest.among_children(self.tags["paragraph"])[parent], n_siblings
            ),
            _safe_ratio(self.chars, self.chars[parent]),
            _safe_ratio(forest.index - parent, forest.end[parent] - parent),
            self.prose_share[parent],
            *(
                self.link_density[indices]
                for indices in (parent, next_sibling, next_sibling[parent])
            ),
        ]

    def place(self) -> list[np.ndarray]:
        """Return positions relative to the headline, lead text and container with the most prose."""
        forest = self.forest
        index = self.forest.index
        container = self.box
        headline, headline_score = self._headline()
        body_chars = (
            self.own_prose
            * ~(self.tags["headline"] | self.tags["heading"])[forest.parent]
        )
        container_prose = np.bincount(container, body_chars, len(index))
        lead = forest.best_of_page(
            (index > headline) * np.minimum(body_chars, _LEAD_CHARS)
        )
        is_common_ancestor = forest.holds(index, headline) & forest.holds(index, lead)
        common_ancestor, largest_container = map(
            forest.best_of_page, (is_common_ancestor * self.depth, container_prose)
        )

        prose_before = forest.before(self.own_prose)
        features = [
            headline_score,
            np.sign(index - headline),
            forest.holds(index, headline),
            forest.holds(container, headline),
            _safe_ratio(prose_before - prose_before[headline], self.prose[forest.root]),
            _safe_ratio(container_prose[container], container_prose[largest_container]),
        ]
        for reference_node in (common_ancestor, container[lead], largest_container):
            features += [
                forest.holds(reference_node, index),
                forest.holds(index, reference_node),
                container == reference_node,
                forest.parent[container] == forest.parent[reference_node],
                self.kind[container] == self.kind[reference_node],
                self.depth[container] - self.depth[reference_node],
            ]
        return features

    def _headline(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and score of the most likely headline on each node's page."""
        forest = self.forest
        in_h1, in_subheading = (
            self.tags[name][forest.parent] for name in ("headline", "heading")
        )
        titles = (page.title for page in forest.pages for _ in page.nodes)
        matches_title = [
            n.text[:_TITLE_PREFIX_CHARS] in title
            for n, title in zip(forest.nodes, titles)
        ]
        is_candidate = (self.own_prose > 0) & (in_h1 | in_subheading)
        scores = is_candidate * (1 + 2 * in_h1 + 3 * np.array(matches_title))
        # Break ties between headings (e.g. site name and article title) by proximity to prose.
        proximity = self.prose_share[self.box] + _safe_ratio(self.depth, self.depth + 1)
        headline = forest.best_of_page(2 * scores + is_candidate * proximity)
        return headline, scores[headline]

    def _heeded_warnings(self) -> np.ndarray:
        """Flag nodes with boilerplate hints, excluding wrappers named after a descendant.

        A hint is ignored on a node that contains the headline or nearly all of the page's text,
        provided the page has no headline outside nodes with boilerplate hints.
        """
        forest = self.forest
        non_link_chars = self.own_chars - self.own_links
        has_boilerplate_hint = np.any(
            [self.hints[name] for name in _BOILERPLATE_HINTS], axis=0
        )
        in_headline = (non_link_chars > 0) & self.tags["headline"][forest.parent]
        is_large = self._share_of_page(forest.within(self.own_chars)) > _WRAPPER_SHARE
        is_wrapper = (is_large | (forest.within(in_headline) > 0)) & ~self.tags[
            "chrome"
        ]
        n_unflagged_headlines = forest.within(
            in_headline & (forest.above(has_boilerplate_hint) == 0)
        )[forest.root]
        return has_boilerplate_hint & ~(is_wrapper & (n_unflagged_headlines == 0))

    def _nearest_boxes(self) -> np.ndarray:
        """Return each node's nearest container. Layout table cells count as containers."""
        table = _find_nearest_ancestor_or_self(
            self.forest, self._each(lambda node: node.tag == "table")
        )
        in_layout_table = self._share_of_page(self.chars)[table] > _LAYOUT_TABLE_SHARE
        container_masks = [
            self.group < 0,
            self.tags["cell"] & in_layout_table,
            *map(self.tags.get, _CONTAINER_GROUPS),
        ]
        return _find_nearest_ancestor_or_self(
            self.forest, np.any(container_masks, axis=0)
        )

    def _each(self, func: Callable[[Node], int]) -> np.ndarray:
        return np.array([func(node) for node in self.forest.nodes])

    def _per_run(self, values: np.ndarray) -> np.ndarray:
        return _safe_ratio(self.forest.within(values), self.runs)

    def _share_of_page(self, totals: np.ndarray) -> np.ndarray:
        return _safe_ratio(totals, totals[self.forest.root])


def _find_nearest_ancestor_or_self(forest: Forest, mask: np.ndarray) -> np.ndarray:
    """Find each node's nearest ancestor-or-self where ``mask`` is true, using pointer jumping."""
    nearest = np.where(mask, forest.index, forest.parent)
    while not np.array_equal(next_nearest := nearest[nearest], nearest):
        nearest = next_nearest
    return nearest


@lru_cache(maxsize=1 << 14)
def _hint_bits(tag: str, names: str) -> int:
    hint_text = _STATE_CLASS_RE.sub("", names) + ("" if tag == TEXT else f" {tag}")
    return sum(
        {
            _KEYWORD_TO_BIT.get(word.lower(), 0)
            for word in _NAME_WORD_RE.findall(hint_text)
        }
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
