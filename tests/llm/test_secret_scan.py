"""Compare the indexed secret scan with plain regex matching. All credentials here are fake."""

import hashlib
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetlens.llm import jobs, trigram_index
from fleetlens.llm.secret_scan import RULES, SecretRule, find_secrets, redact_secrets
from fleetlens.llm.trigram_query import (
    MATCH_ALL,
    AllOf,
    AnyOf,
    build_trigram_query,
    trigrams_in,
)
from tests.compare import get_physical_plan, collect_records, collect_sorted_rows
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)

FAKE_SECRETS = {
    "assign": "PassWord': 'not/a+real_one",
    "access": "AKIA" + "X" * 16,
    "hex": "0123456789abcdef",
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "x" * 12,
    "stripe": "sk_live_" + "x" * 24,
    "google": "AIza" + "x" * 35,
    "jwt": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "bearer": "Bearer " + "x" * 24,
    "url_password": "db://user:made-up@host",
}
EDGE_CASES = [
    "token=short secret=exactly12chr apikey=elevenchars",
    "token=secret: swallowed-by-the-first",
    "😀é token = " + "a" * 20 + " 😀 API_KEY:" + FAKE_SECRETS["access"],
    "AKIA" + "X" * 13 + " " + "f" * 15 + " to\u212aen=kelvin-sign-is-no-k",
    "x" * 62 + "token=across-a-stretch",
    "\n".join(f"é secret={i:016d}" for i in range(3000)),
]


def compute_reference_findings(text, rules=RULES):
    findings = [
        (match.start(), rule_index, rule.kind, match.end(), match.start(rule.group))
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return sorted(findings)


def holds(query, text):
    if isinstance(query, str):
        return query.encode() in text.encode().lower()
    return (all if isinstance(query, AllOf) else any)(
        holds(part, text) for part in query.parts
    )


def test_builds_trigram_queries_for_simple_patterns():
    assert build_trigram_query("AKIA[A-Z0-9]+") == AllOf(frozenset({"aki", "kia"}))
    assert build_trigram_query(r"(abc|x[yz]z)\d+") == AnyOf(
        frozenset({"abc", "xyz", "xzz"})
    )
    for pattern in (
        "[0-9a-f]{16,}",
        "abc|d",
        "(abc)*",
        "[^a]bc",
        r"\p{L}abc",
        "[a[b]]cd",
    ):
        assert build_trigram_query(pattern) == MATCH_ALL
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


PATTERNS = st.recursive(
    st.sampled_from(["a", "bc", "Abc", "cab", "[ab]", "[^a]", ".", "é"]),
    lambda inner: st.builds(
        str.format,
        st.sampled_from(
            "{}{} {}{} ({}|{}) ({})?{} ({})+{} ({}){{2}}{} ({})*{}".split()
        ),
        inner,
        inner,
    ),
    max_leaves=6,
)


@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(pattern, fullmatch=True, alphabet="aAbcé"))
    assert holds(build_trigram_query(pattern), text)


def test_postings_are_intersected_per_document(spark):
    docs = documents(
        spark, [(1, "AkIa"), (2, "aki"), (3, "kia"), (63, "kia aki"), (64, "aki")]
    )
    query = build_trigram_query("akia")
    candidates_df = trigram_index.search(
        trigram_index.build_index(docs, trigrams_in(query)), {"q": query}
    )
    assert collect_sorted_rows(candidates_df.select("block", "candidates.q")) == [
        (0, 2 - 2**63)
    ]


def test_findings_match_reference_for_all_secret_kinds_and_edge_cases(
    spark, nothing_is_small
):
    texts = [
        *(f"See {secret}, thanks." for secret in FAKE_SECRETS.values()),
        *EDGE_CASES,
    ]
    rows = make_edge_case_rows() + [(-9 * n, text) for n, text in enumerate(texts)]
    rows += [(None, FAKE_SECRETS["github"]), (9005, FAKE_SECRETS["access"])]
    docs = with_conflicting_columns(
        documents(spark, rows), "secrets secrets_candidates block bit data"
    )
    result = collect_records(find_secrets(docs))
    assert len(result) == len(rows)
    for row in result:
        findings = [tuple(finding.values()) for finding in row["secrets"]]
        assert findings == compute_reference_findings(row["text"])
        assert row["secrets_candidates"] == row["block"] == "mine"
    assert {finding["kind"] for row in result for finding in row["secrets"]} == set(
        FAKE_SECRETS
    )


def test_redacts_only_secret_values(spark):
    expected = {
        None: None,
        "nothing here": "nothing here",
        FAKE_SECRETS["hex"]: "[REDACTED]",
        f'😀 token = "x{FAKE_SECRETS["hex"]}y{FAKE_SECRETS["hex"]}" end': '😀 token = "[REDACTED]" end',
        FAKE_SECRETS["url_password"]: "db://user:[REDACTED]@host",
        EDGE_CASES[-1]: "\n".join(["é secret=[REDACTED]"] * 3000),
    }
    docs = with_conflicting_columns(
        documents(spark, list(enumerate(expected))), "secrets"
    )
    assert collect_sorted_rows(redact_secrets(docs)) == [
        (*row, "mine") for row in enumerate(expected.values())
    ]


def test_empty_input_and_rules_without_trigrams(spark):
    assert find_secrets(documents(spark, [])).count() == 0
    (row,) = collect_records(
        find_secrets(documents(spark, [(1, "a 123")]), [SecretRule("digits", r"\d+")])
    )
    assert [(finding["start"], finding["end"]) for finding in row["secrets"]] == [
        (2, 5)
    ]
    with pytest.raises(ValueError):
        find_secrets(documents(spark, []), [])


def test_sample_corpus_report_matches_reference_without_python_udfs(spark, data_root):
    data_dir, expected = str(data_root / "sf0.01"), []
    for doc_id, text in read_sample_rows(data_dir, "documents", "doc_id", "text"):
        findings = compute_reference_findings(text)
        spans = [
            (rule, f"{kind}:{start}:{end}") for start, rule, kind, end, _ in findings
        ]
        counts = [
            sum(rule == rule_index for rule, _ in spans) for rule_index in range(3)
        ]
        digest = hashlib.sha256(
            ",".join(s for rule, s in spans if rule < 3).encode()
        ).hexdigest()
        expected.append((doc_id, *counts, digest, ",".join(span for _, span in spans)))
    report = jobs.secret_scan(spark, data_dir)
    assert collect_sorted_rows(report) == sorted(expected) and any(
        row[1] for row in expected
    )
    assert not re.search("Python|Arrow|Pandas|RDD", get_physical_plan(report))
