"""Tests for line-level quality rules, and for word statistics against reference counts."""

import re
from collections import Counter

from fleetlens.llm import jobs
from fleetlens.llm.quality_rules import apply_quality_rules, first_failed_rule
from tests.compare import get_physical_plan, collect_records, collect_sorted_rows
from tests.llm.texts import (
    documents,
    in_order,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_reference_counts(doc_id, text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, t in enumerate(trigrams)
            if trigram_counts[t] > 1
            for k in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    word_chars = sum(map(len, words))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        word_chars,
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def test_reports_first_failed_rule_per_line(spark):
    rule_by_line = {
        "An ordinary sentence.": None,
        'She asked, "Why?"  ': None,
        "これは文です。": None,
        "We need the following:": None,
        prose(1, 40) + " and so on": None,
        prose(1, 60) + " The privacy policy changed.": None,
        "Home | News | Sport | Weather.": "navigation",
        "Start > Shop > Shoes": "navigation",
        "« Read more... »": "navigation",
        "This site uses cookies.": "boilerplate",
        "© 2025 Example.": "boilerplate",
        "TOUS DROITS RÉSERVÉS.": "boilerplate",
        "no end in sight": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "win$$$ big### today.": "punctuation",
    }
    lines_df = documents(spark, list(enumerate(rule_by_line)))
    assert (
        dict(
            collect_sorted_rows(
                lines_df.select("text", first_failed_rule(lines_df.text).alias("rule"))
            )
        )
        == rule_by_line
    )


def test_removes_failing_lines_and_rejects_documents_losing_too_much_text(spark):
    clean_text = prose(1, 100)
    menu = "Home | News | Contact"
    long_menu = " | ".join(prose(2, 50).split())
    rows = [
        (1, f"{menu}\n{clean_text}\n\nAll rights reserved.\n{menu}"),
        (2, f"{clean_text}\n{long_menu}"),
    ]
    accepted, rejected = collect_records(
        apply_quality_rules(documents(spark, rows)).orderBy("doc_id")
    )
    assert accepted["clean_text"] == rejected["clean_text"] == clean_text
    assert [
        accepted[f"n_{rule}_lines"] for rule in ("dup", "navigation", "boilerplate")
    ] == [1, 1, 1]
    assert accepted["kept"] and not rejected["kept"] and not rejected["base_failed"]
    assert rejected["lost_share"] == len(long_menu) / (len(clean_text) + len(long_menu))


def test_handles_edge_case_rows_and_threshold_boundaries(spark):
    half_repeated = "a b c d e " * 5 + " ".join(f"w{n}" for n in range(25)) + "."
    texts = [prose(1, 49), prose(1, 50), half_repeated, "e " + half_repeated]
    texts.append("a\n \na\n \na\r\n\xa0")
    rows = make_edge_case_rows() + list(enumerate(texts))
    result_df = apply_quality_rules(
        with_conflicting_columns(documents(spark, rows), "kept n_words clean_text")
    )
    assert collect_sorted_rows(result_df, *BASE_COLUMNS) == in_order(
        [compute_reference_counts(*row) for row in rows]
    )
    assert (
        result_df.filter(
            "kept IS NULL OR clean_text IS NULL OR kept AND base_failed"
        ).count()
        == 0
    )
    assert apply_quality_rules(documents(spark, [])).count() == 0


def test_sample_report_matches_reference_counts_and_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    report = jobs.quality_rules(spark, data_dir)
    assert "Exchange" not in get_physical_plan(report)
    report, rows = report.toArrow(), read_sample_rows(
        data_dir, "documents", "doc_id", "text"
    )
    assert collect_sorted_rows(report, *BASE_COLUMNS) == sorted(
        compute_reference_counts(*row) for row in rows
    )
    labels = dict(read_sample_rows(data_dir, "labels", "doc_id", "quality"))
    eval_rows = [
        r
        for r in collect_records(report)
        if r["doc_id"] in labels and not r["base_failed"]
    ]
    assert sum(row["kept"] == labels[row["doc_id"]] for row in eval_rows) >= 0.99 * len(
        eval_rows
    )
