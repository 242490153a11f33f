"""Tests for main-text extraction on pages outside the training set. All pages are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetlens.llm import jobs
from fleetlens.llm.html.boosting import fit_trees
from fleetlens.llm.html.dom import parse_page
from fleetlens.llm.html.extraction import (
    decode,
    extract_main_text,
    fit_extractor,
    layout_model,
    extract_main_text_batch,
)
from fleetlens.llm.html.features import Forest
from fleetlens.llm.html.layouts import generate_synthetic_pages
from tests.compare import collect_sorted_rows
from tests.llm.texts import in_order, prose, read_sample_rows, with_conflicting_columns

HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <a> </a> <li> <td> <x-y> </x-y> <svg> < &# w".split()
)
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(5))
# Handwritten, independent of the generated layouts. {a} is the article; {x}, {y} and {z} are not.
LAYOUTS = {
    "semantic": "<header><h1><a href=/>Site</a></h1><nav><ul>{links}</ul></nav></header><main>"
    "<article>{a}</article><section id=comments><h2>Comments</h2><article><p>{x}</p></article>"
    "<article><p>{y}</p></article></section></main><aside><p>{z}</p></aside><footer>{s}</footer>",
    "classes": "<div id=cookie-bar>{s} <button>OK</button></div><div class='page has-sidebar'>"
    "<ul class=topMenu>{links}</ul><div class=entry-content>{a}</div><div class=comment-list>"
    "<div class=comment-body><p>{x}</p></div></div><div id=sidebar><p>{y}</p></div></div>",
    "tables": "<table><tr><td colspan=2><a href=/>Home</a> | <a href=/a>About</a><tr>"
    "<td width=150><ul>{links}</ul><td>{a}<tr><td colspan=2><small>&copy; {s}</small></table>",
    "nameless": "<div class=q1><ul>{links}</ul></div><div class=q2><div class=q3>{a}</div>"
    "<div class=q4><h3>Reactions</h3><div class=q5><b>Ann</b><p>{x}</p><a href=#>Reply</a></div>"
    "<div class=q5><b>Bo</b><p>{y}</p><a href=#>Reply</a></div></div></div><div class=q6>{s}</div>",
    "interrupted": "<nav>{links}</nav><article>{a}<div class=ad-slot>{s}</div><aside>{x}</aside>"
    "<form><p>{s}</p><input></form><div class=comments><p>{y}</p></div></article>",
    "page_form": "<form id=aspnetForm><div id=nav>{links}</div><div id=content>{a}</div>"
    "<div id=footer><p>{x}</p></div></form>",
    "bare": "{a}",
}


def extract_text_blocks(page):
    return [node.text for node in parse_page(page).nodes if node.text]


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p>a &amp;amp;\n\t<b>b</b>c&nbsp;d &#x1F600;</p>", ["a &amp; bc d 😀"]),
        ("<p><b>one<br><p>two</b> too</p>three", ["one", "two too", "three"]),
        ("a<br>b<br> <br>c<hr>d", ["a b", "c", "d"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c -->a",
            ["a"],
        ),
        (
            "<p>a<span hidden><span>b</span>c</span>d<div style='display: none'>e</div>",
            ["ad"],
        ),
        ("<ul><li>a<ul><li>b<li>c</ul>d<li>e</ul>", ["a", "b", "c", "d", "e"]),
        ("</div><![if x]><![what]>1 < 2<p>cut <a hre", ["1 < 2", "cut"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
)
def test_parses_text_blocks(page, blocks):
    assert extract_text_blocks(page) == blocks


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_parses_to_valid_tree(fragments):
    nodes = parse_page("".join(fragments)).nodes
    assert all(
        n.parent < i < n.end <= nodes[n.parent].end for i, n in enumerate(nodes) if i
    )


def test_decoded_mask_satisfies_tree_constraints():
    forest = Forest([parse_page("<div><p>a</p><p>b</p></div><div>c</div>")] * 2)
    is_element = np.array([not node.text for node in forest.nodes])
    for log_odds in np.random.default_rng(0).normal(size=(200, len(forest.nodes))):
        keep_mask = decode(forest, log_odds)
        assert keep_mask[forest.parent[keep_mask]].all()
        assert forest.among_children(keep_mask)[keep_mask & is_element].all()
        assert keep_mask[keep_mask[forest.parent] & (log_odds > 0)].all()
        assert (keep_mask[forest.roots] == (log_odds[forest.roots] > 0)).all()
        assert (
            forest.among_children(keep_mask)[forest.parent[keep_mask & (log_odds < 0)]]
            == 1
        ).all()


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((4, 4000), np.float32)
    labels = (features[0] > 0.3) ^ (features[1] > 0.6)
    model = fit_trees(features[:, :3000].copy(), labels[:3000], rounds=30, depth=3)
    assert (
        (model.log_odds(features[:, 3000:].copy()) > 0) == labels[3000:]
    ).mean() > 0.96


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("paragraphs", [1, 6])
def test_extracts_article_from_handwritten_layouts(layout, paragraphs):
    blocks = [
        prose(0, 6),
        *(prose(seed, 15 * seed) for seed in range(1, paragraphs + 1)),
    ]
    article = f"<h1>{blocks[0]}</h1>" + "".join(
        f"<p>{block}</p>" for block in blocks[1:]
    )
    boilerplate = {
        "x": prose(20, 90),
        "y": prose(21, 60),
        "z": prose(22, 40),
        "s": prose(23, 9),
    }
    body = LAYOUTS[layout].format(a=article, links=LINKS, **boilerplate)
    page = f"<html><head><title>{blocks[0]} - Site</title></head><body>{body}</body></html>"
    assert extract_main_text_batch([page], layout_model()) == ["\n".join(blocks)]


def test_precision_and_recall_on_held_out_synthetic_pages():
    pages, texts = zip(*generate_synthetic_pages(300, seed=1))
    correct_chars = extracted_chars = expected_chars = 0
    for extracted, text in zip(extract_main_text_batch(pages, layout_model()), texts):
        correct_chars += sum(
            map(len, set(extracted.split("\n")) & set(text.split("\n")))
        )
        extracted_chars = extracted_chars + len(extracted)
        expected_chars = expected_chars + len(text)
    assert (
        correct_chars / extracted_chars > 0.96 and correct_chars / expected_chars > 0.96
    )


def test_extracts_exact_article_text_from_sample_pages(spark, data_root):
    data_dir, expected = str(data_root / "sf0.1"), []
    for page_id, url, page in read_sample_rows(
        data_dir, "pages", "page_id", "url", "html"
    ):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(f).split()) for f in fragments))
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(jobs.html_extraction(spark, data_dir)) == sorted(
        expected
    )


def test_handles_edge_case_rows(spark):
    paragraphs = [prose(seed, 30) for seed in range(3000)]
    cases = [(1, None, ""), (2, "", ""), (3, f"<nav><ul>{LINKS}</ul></nav>", "")]
    cases += [(None, prose(1, 40), prose(1, 40))] * 2
    cases += [(4, "<article><p>" + "<p>".join(paragraphs), "\n".join(paragraphs))]
    pages_df = spark.createDataFrame(
        [case[:2] for case in cases], "page_id long, html string"
    )
    result_df = extract_main_text(with_conflicting_columns(pages_df, "text"))
    assert collect_sorted_rows(result_df, "page_id", "html", "text") == in_order(cases)
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_fits_extractor_on_custom_labelled_pages(spark):
    def make_example(seed):
        main_text = prose(seed, 5 + seed)
        return (
            f"<article>{prose(seed + 99, 30)}</article><footer>{main_text}</footer>",
            main_text,
        )

    labelled_df = spark.createDataFrame(
        [make_example(seed) for seed in range(40)], "html string, text string"
    )
    assert extract_main_text_batch(
        [make_example(50)[0]], fit_extractor(labelled_df, max_pages=30)
    ) == [make_example(50)[1]]
