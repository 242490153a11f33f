"""Credential detection and redaction using only built-in DataFrame functions.

Each rule's regex is compiled to a Boolean trigram query and evaluated against an inverted index,
so the regex runs only on candidate documents. Rules without required trigrams need a full scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import trigram_index
from fleetlens.llm.arrays import let, prefix_scan
from fleetlens.llm.corpus import with_lookup_column, text_or_empty, unique_column_name
from fleetlens.llm.trigram_query import MATCH_ALL, build_trigram_query, trigrams_in
from fleetlens.sources.parquet import materialize


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one type of secret.

    Attributes:
        kind: The name of the secret type.
        pattern: A Java regular expression that must not match the empty string.
        group: The capture group containing the secret. It must end where the match ends.
        min_length: Minimum secret length. Matches with a shorter secret are discarded but still
            consume their input.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# The published formats of other common credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+"
        r"(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer ([A-Za-z0-9+/_.=~-]{24,})", group=1),
    SecretRule("url_password", r"://[\w.%-]{1,64}:([^\s/@\[\]]{4,128})(?=@)", group=1),
)
RULES = BASE_RULES + FORMAT_RULES

_FINDINGS_TYPE = (
    "array<struct<start: int, rule: int, kind: string, end: int, secret_start: int>>"
)
_CHUNK_CHARS = 1024


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, output_col: str = "secrets"
) -> DataFrame:
    """Scan the full ``text`` and add or replace ``output_col`` with an array of all findings.

    Each finding has ``start``, ``rule`` (the rule index), ``kind``, ``end`` and ``secret_start``.
    Offsets are zero-based code point positions, and ``end`` is exclusive. Each rule's matches are
    leftmost and non-overlapping, but matches from different rules may overlap. Findings are
    sorted by ``start``, then by rule.

    Null text has no findings. Every row is returned with the findings for its own text, even if
    its ``doc_id`` is null or duplicated. Empty input returns an empty DataFrame.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("there must be rules, and their kinds must differ")
    queries = {rule.kind: build_trigram_query(rule.pattern) for rule in rules}
    index_queries = {
        kind: query for kind, query in queries.items() if query != MATCH_ALL
    }
    candidates_col = unique_column_name(docs, f"{output_col}_candidates")
    if index_queries:
        index = trigram_index.build_index(
            docs, set().union(*map(trigrams_in, index_queries.values()))
        )
        # Materialize so Spark has size statistics and shuffles the texts only when necessary.
        blocks = materialize(trigram_index.search(index, index_queries))
        docs = with_lookup_column(
            docs, trigram_index.doc_block_id(), blocks, candidates_col
        )

    def apply_rule(rule_idx: int, rule: SecretRule) -> Column:
        has_match = text_or_empty().rlike(rule.pattern)
        if rule.kind in index_queries:
            candidate_bit = F.col(candidates_col)[rule.kind].bitwiseAND(
                trigram_index.doc_bit()
            )
            has_match = F.when(candidate_bit != 0, has_match)
        return F.when(has_match, _find_rule_matches(rule_idx, rule)).otherwise(
            F.array().cast(_FINDINGS_TYPE)
        )

    findings = F.concat(
        *(apply_rule(rule_idx, rule) for rule_idx, rule in enumerate(rules))
    )
    return docs.withColumn(output_col, F.sort_array(findings)).drop(candidates_col)


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, marker: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``marker``, using one marker for overlapping secrets.

    For assignments, only the value is redacted. Text without secrets, null text and all other
    columns are unchanged.
    """
    findings_col = unique_column_name(docs, "secrets")
    spans = F.sort_array(
        F.transform(findings_col, lambda f: F.array(f["secret_start"], f["end"]))
    )
    redacted = let(spans, lambda arr: F.array_join(_split_around_spans(arr), marker))
    text = F.when(F.size(findings_col) > 0, redacted).otherwise(F.col("text"))
    return (
        find_secrets(docs, rules, findings_col)
        .withColumn("text", text)
        .drop(findings_col)
    )


def _find_rule_matches(rule_idx: int, rule: SecretRule) -> Column:
    """Return the findings for one rule.

    Spark does not return the offsets of all matches, so they are computed as a prefix sum of gap
    and match lengths.
    """
    text = text_or_empty()
    pattern = F.lit(rule.pattern)

    def get_lengths(texts: Column) -> Column:
        return F.transform(texts, lambda x: F.length(x))

    def locate_matches(lengths: Column) -> Column:
        def build_finding(end: Column, i: Column) -> Column:
            start, secret_start = (
                end - lengths[field][i] for field in ("match", "secret")
            )
            return F.struct(start, F.lit(rule_idx), F.lit(rule.kind), end, secret_start)

        deltas = F.transform(
            lengths["match"], lambda length, i: lengths["gap"][i] + length
        )
        return F.transform(prefix_scan(deltas, lambda a, b: a + b), build_finding).cast(
            _FINDINGS_TYPE
        )

    lengths = F.struct(
        get_lengths(F.split(text, rule.pattern)).alias("gap"),
        get_lengths(F.regexp_extract_all(text, pattern, 0)).alias("match"),
        get_lengths(F.regexp_extract_all(text, pattern, rule.group)).alias("secret"),
    )
    return F.filter(
        let(lengths, locate_matches),
        lambda f: f["end"] - f["secret_start"] >= rule.min_length,
    )


def _split_around_spans(spans: Column) -> Column:
    """Split ``text`` around sorted ``[start, end]`` spans, with null between overlapping spans.

    Seeking to a code point requires a scan from the start of the string, so the text is first
    split into fixed-size chunks. This keeps the runtime linear for long texts with many secrets.
    """

    def extract_segments(inputs: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            first, last = (
                (offset / _CHUNK_CHARS).cast("int") for offset in (start, end)
            )
            segment_chunks = F.transform(
                F.sequence(first, last), lambda i: F.get(inputs["stretches"], i)
            )
            segment = F.substr(
                F.array_join(segment_chunks, ""), start % _CHUNK_CHARS + 1, end - start
            )
            return F.when(start <= end, segment)

        return F.zip_with(inputs["starts"], inputs["ends"], extract_segment)

    running_max_end = prefix_scan(F.transform(spans, lambda span: span[1]), F.greatest)
    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    inputs = F.struct(
        F.array_prepend(running_max_end, 0).alias("starts"),
        F.array_append(
            F.transform(spans, lambda span: span[0]), F.length("text")
        ).alias("ends"),
        chunks.alias("stretches"),
    )
    return let(inputs, extract_segments)
