"""Extract the main text of web pages by classifying DOM nodes with boosted trees.

The model predicts the log-odds that a node contains main text, given that its parent does.
Predictions are decoded top-down, so a paragraph inside a dropped comment section is also dropped,
and an element is never kept when all of its children are dropped.
"""

from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.corpus import text_or_empty
from fleetlens.llm.html.boosting import BoostedTrees, fit_trees
from fleetlens.llm.html.dom import parse_page
from fleetlens.llm.html.features import Forest, compute_node_features
from fleetlens.llm.html.layouts import generate_synthetic_pages
from fleetlens.llm.workers import SLICE_BYTES, batch_by_size, with_batch_results

_NUM_SYNTHETIC_PAGES = 3000


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Add or replace the ``text`` column with the article text from ``html``, minus boilerplate.

    Character references are decoded, whitespace within each block is collapsed, and blocks are
    joined with newlines in document order. ``model`` defaults to ``layout_model()``. Does not
    trigger a shuffle.

    Pages that are null, empty or have no main text yield an empty string. Unclosed and truncated
    markup is parsed on a best-effort basis. Each result depends only on the row's ``html``, so
    duplicate rows and null ids need no special handling. Empty input returns an empty DataFrame.
    """
    model = model or layout_model()

    def extract_batch(htmls: pa.Array) -> list[list[str]]:
        return [extract_main_text_batch(htmls.to_pylist(), model)]

    return with_batch_results(
        pages, extract_batch, [text_or_empty("html")], "text string"
    )


def fit_extractor(labelled: DataFrame, max_pages: int = 2000) -> BoostedTrees:
    """Train an extraction model on labelled rows of ``html`` and the expected ``text``.

    Training runs on the driver, using a hash-based sample of at most ``max_pages`` pages.
    """
    pairs = labelled.select(
        *(text_or_empty(name).alias(name) for name in ("html", "text"))
    )
    sample = pairs.orderBy(F.xxhash64("html", "text")).limit(max_pages).collect()
    if not sample:
        raise ValueError("there are no labelled pages to learn from")
    return _fit_model(sample)


@cache
def layout_model() -> BoostedTrees:
    """Return the default model, trained on synthetic pages. The first call takes a few seconds."""
    return _fit_model(generate_synthetic_pages(_NUM_SYNTHETIC_PAGES))


def extract_main_text_batch(htmls: Sequence[str], model: BoostedTrees) -> list[str]:
    """Return the main text of each page in a batch."""
    forest = Forest([parse_page(html) for html in htmls])
    keep_mask = decode(forest, model.log_odds(compute_node_features(forest)))
    blocks_by_page: list[list[str]] = [[] for _ in htmls]
    for node_index, page_index in zip(
        np.flatnonzero(keep_mask).tolist(), forest.page[keep_mask].tolist()
    ):
        if text := forest.nodes[node_index].text:
            blocks_by_page[page_index].append(text)
    return ["\n".join(blocks) for blocks in blocks_by_page]


def decode(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the nodes to keep.

    A kept element retains its children with positive log-odds, and always its top-scoring child.
    """
    is_child = forest.parent != forest.index
    max_child_log_odds = np.full(len(log_odds), -np.inf)
    np.maximum.at(max_child_log_odds, forest.parent[is_child], log_odds[is_child])
    is_selected = (log_odds > 0) | is_child & (
        log_odds == max_child_log_odds[forest.parent]
    )
    return forest.above(~is_selected) == 0


def _fit_model(labelled: Iterable[tuple[str, str]]) -> BoostedTrees:
    batches = batch_by_size(labelled, lambda pair: len(pair[0]), SLICE_BYTES)
    features, labels = zip(*map(_build_training_examples, batches))
    return fit_trees(np.hstack(features), np.concatenate(labels))


def _build_training_examples(
    labelled: list[tuple[str, str]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return features and labels for root nodes and nodes whose parent contains main text."""
    pages, is_main_text = [], []
    for html, text in labelled:
        pages.append(parse_page(html))
        main_blocks = set(text.split("\n")) - {""}
        is_main_text += [node.text in main_blocks for node in pages[-1].nodes]
    forest = Forest(pages)
    has_main_text = forest.within(np.array(is_main_text)) > 0
    train_mask = has_main_text[forest.parent] | (forest.index == forest.root)
    return (
        compute_node_features(forest).compress(train_mask, axis=1),
        has_main_text[train_mask],
    )
