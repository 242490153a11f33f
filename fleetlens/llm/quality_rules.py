"""Rule-based line filtering that rejects documents when too much content is removed."""

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import let, total
from fleetlens.llm.corpus import text_or_empty, utf8_bytes, with_struct_fields
from fleetlens.llm.workers import with_row_results

SYMBOLS = "#*$%&|<>"
LINE_RULES = ("navigation", "boilerplate", "punctuation")

# Phrases that indicate site boilerplate rather than page content.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
    "alle rechte vorbehalten",
    "todos los derechos reservados",
    "tous droits réservés",
)
# Link and button labels, matched only against a whole line.
NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

_REPEAT_WINDOW = 3
_SENTENCE_END_PATTERN = r"""[.!?…。！？؟।]["'’”»)\]]*"""
_SEPARATOR_PATTERN = r"(?:\||\s[>»›·•/])(?=\s|$)"
_NOISE_PATTERN = r"[!?#*$%&]{2,}"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the document-level and line-level quality rules.

    Attributes:
        min_words: Minimum document word count, measured before line filtering.
        max_repeat_percent: Maximum percentage of words in repeated word trigrams, measured before
            line filtering.
        max_lost_share: Maximum fraction of characters cleaning can remove from a kept document.
        min_chars_per_separator: A line with two or more separators is classified as navigation if
            it has at most this many characters per separator.
        min_chars_per_noise: A line with two or more runs like ``!!!`` is classified as noise if it
            has at most this many characters per run.
        max_notice_chars: Maximum length of a line that can be dropped as boilerplate.
        min_prose_chars: Lines at least this long may have sentence-ending punctuation anywhere;
            shorter lines must end with it.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.3
    min_chars_per_separator: int = 30
    min_chars_per_noise: int = 40
    max_notice_chars: int = 200
    min_prose_chars: int = 80


def apply_quality_rules(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Clean ``text`` and evaluate the quality rules without a shuffle.

    Words are split on ASCII whitespace. Returns every row, with these columns added or replaced:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (see ``SYMBOLS``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in a word trigram that occurs more than once.
    - ``n_navigation_lines``, ``n_boilerplate_lines``, ``n_punctuation_lines``: distinct lines that
      fail each rule, counted under the first rule they fail.
    - ``clean_text``: the text with blank, duplicate and failing lines removed.
    - ``lost_share``: the fraction of characters on non-blank lines removed by cleaning.
    - ``base_failed``: the original text has too few words or too many repeated words.
    - ``kept``: not ``base_failed``, and ``lost_share`` does not exceed its threshold.

    Null or blank text has no words and a ``lost_share`` of 0, and is rejected. Each row is
    evaluated on its text alone, so duplicate rows and null ids need no special handling. Empty
    input returns an empty DataFrame.
    """
    stats_schema = "n_words long, word_chars long, n_symbols long, n_repeat_words long"
    with_stats = with_row_results(
        docs, _compute_word_stats, [utf8_bytes()], stats_schema
    )
    lines = F.filter(
        F.split(text_or_empty(), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    cleaned = with_struct_fields(
        with_stats, let(lines, lambda arr: _clean_lines(arr, thresholds))
    )
    base_failed = (F.col("n_words") < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * F.col("n_words")
    )
    passes_rules = ~base_failed & (F.col("lost_share") <= thresholds.max_lost_share)
    return cleaned.withColumns({"base_failed": base_failed, "kept": passes_rules})


def first_failed_rule(
    line: Column, thresholds: QualityThresholds = QualityThresholds()
) -> Column:
    """Return the first rule in ``LINE_RULES`` that the line fails, or null if it passes all."""
    length = F.length(line)

    def is_dense(pattern: str, min_chars_per_match: int) -> Column:
        min_matches = F.greatest(length / min_chars_per_match, F.lit(2))
        return F.regexp_count(line, F.lit(pattern)) >= min_matches

    is_nav_label = line.rlike(rf"(?i)^\W*+(?:{'|'.join(NAVIGATION_LABELS)})\W*+$")
    is_boilerplate = (length <= thresholds.max_notice_chars) & line.rlike(
        rf"(?iu)^\s*+(?:©|copyright\s)|{'|'.join(BOILERPLATE_PHRASES)}"
    )
    is_prose = (length >= thresholds.min_prose_chars) & line.rlike(
        rf"{_SENTENCE_END_PATTERN}\s|[。！？]"
    )
    is_punctuated = is_prose | line.rlike(rf"(?:{_SENTENCE_END_PATTERN}|[:;])\s*+$")
    return (
        F.when(
            is_dense(_SEPARATOR_PATTERN, thresholds.min_chars_per_separator)
            | is_nav_label,
            "navigation",
        )
        .when(is_boilerplate, "boilerplate")
        .when(
            ~is_punctuated | is_dense(_NOISE_PATTERN, thresholds.min_chars_per_noise),
            "punctuation",
        )
    )


def _clean_lines(lines: Column, thresholds: QualityThresholds) -> Column:
    def classify_line(line: Column) -> Column:
        return F.struct(
            line.alias("line"), first_failed_rule(line, thresholds).alias("rule")
        )

    def summarize(classified: Column) -> Column:
        def count_failures(rule: str) -> Column:
            return total(classified, lambda x: x["rule"].eqNullSafe(rule).cast("int"))

        valid_lines = F.filter(classified, lambda x: x["rule"].isNull())["line"]
        total_chars = total(lines, F.length)
        removed_fraction = F.try_divide(
            total_chars - total(valid_lines, F.length), total_chars
        )
        return F.struct(
            (F.size(lines) - F.size(classified)).cast("long").alias("n_dup_lines"),
            *(count_failures(rule).alias(f"n_{rule}_lines") for rule in LINE_RULES),
            F.array_join(valid_lines, "\n").alias("clean_text"),
            F.coalesce(removed_fraction, F.lit(0.0)).alias("lost_share"),
        )

    return let(F.transform(F.array_distinct(lines), classify_line), summarize)


def _compute_word_stats(text: bytes) -> tuple[int, int, int, int]:
    """Count words, code points in words, symbols, and words in repeated n-grams.

    Counting n-grams needs a hash table per document, which Spark's array functions lack.
    """
    words = text.split()
    ngrams = list(zip(*(words[offset:] for offset in range(_REPEAT_WINDOW))))
    ngram_counts = Counter(ngrams)
    n_repeat_words = 0
    if len(ngram_counts) < len(ngrams):
        is_repeated = np.fromiter(map(ngram_counts.get, ngrams), np.int64) > 1
        n_repeat_words = np.count_nonzero(
            np.convolve(is_repeated, np.ones(_REPEAT_WINDOW))
        )
    n_symbols = len(text) - len(text.translate(None, SYMBOLS.encode()))
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        n_symbols,
        n_repeat_words,
    )
