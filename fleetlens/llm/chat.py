"""Render conversations as training text with a loss mask, and parse the rendered text."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.corpus import text_or_empty
from fleetlens.llm.spans import SPANS_TYPE
from fleetlens.llm.templates import Fragment, Turns, compile_template
from fleetlens.llm.workers import batch_by_size, map_batches, iter_row_tuples
from fleetlens.operators.relational import join_null_safe
from fleetlens.sources.parquet import materialize

_BATCH_CHARS = 1 << 20
_ROW_OVERHEAD_CHARS = 256
_LAST_SEGMENT = 2**63 - 1


@dataclass(frozen=True)
class ChatFormat:
    """A chat template and the control strings that only the template may emit.

    Attributes:
        template: Template source; see ``template_syntax``. A message has a ``role`` and a ``text``.
        control_strings: Reserved markers. Each needs at least two characters and no backslash.
        constants: Named values available to the template.
    """

    template: str
    control_strings: tuple[str, ...]
    constants: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if any(len(marker) < 2 or "\\" in marker for marker in self.control_strings):
            raise ValueError(
                "a control string needs two characters and may hold no backslash"
            )

    def escape(self, text: str) -> str:
        """Double each backslash and insert one after the first character of each control string."""
        return self._to_escape.sub(lambda match: match[0] + "\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Undo ``escape``."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    @cached_property
    def _to_escape(self) -> re.Pattern:
        patterns = (
            f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in self.control_strings
        )
        return re.compile("|".join([r"\\", *patterns]))


INSTRUCT = ChatFormat(
    template="""
        {{- bos -}}
        {%- for message in messages -%}
            {%- if message.role == "user" -%}
                [INST] {{ message.text }} [/INST]
            {%- elif message.role == "assistant" -%}
                [REPLY]{% generation %}{{ message.text }}{% endgeneration %}{{ eos }}
            {%- else -%}
                [ROLE]{{ message.role }}[TEXT]{{ message.text }}[/TEXT]
            {%- endif -%}
        {%- endfor -%}
    """,
    control_strings=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[REPLY]",
        "[ROLE]",
        "[TEXT]",
        "[/TEXT]",
    ),
    constants={"bos": "<s>", "eos": "</s>"},
)

_INSTRUCT_TURN_RE = re.compile(
    r"(?:<s>)?(?:\[INST\] (?P<user>.*?) \[/INST\]|\[REPLY\](?P<assistant>.*?)</s>"
    r"|\[ROLE\](?P<role>.*?)\[TEXT\](?P<text>.*?)\[/TEXT\])",
    re.DOTALL,
)
_PARTS_SCHEMA = (
    f"segment long, part int, is_whole boolean, text string, loss_spans {SPANS_TYPE}"
)
_SUMMARY_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def format_conversations(
    turns_df: DataFrame,
    chat_format: ChatFormat = INSTRUCT,
    turns_per_segment: int = 4096,
    chars_per_part: int = 1 << 22,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``segment``, ``part``, ``is_whole``, ``text`` and ``loss_spans``, the code
    point ranges covered by the loss mask. Roles and texts are escaped before they are passed to
    the template.

    A typical conversation produces one row with ``is_whole`` set. A very long one is never rendered
    by a single task or held in memory: each range of ``turns_per_segment`` turn numbers is rendered
    separately, in parts of about ``chars_per_part`` characters. Concatenating the parts in
    ``segment`` and ``part`` order gives the full text.

    A null role or text is treated as empty. A null ``turn`` sorts last, and rows with a duplicate
    ``turn`` are all rendered, ordered by role and text. Rows with a null ``conv_id`` form one
    conversation. Empty input produces empty output.
    """
    render = compile_template(chat_format.template, chat_format.constants)

    def build_message(role: str, text: str) -> dict:
        return {"role": chat_format.escape(role), "text": chat_format.escape(text)}

    def build_turns(rows: Iterator[tuple]) -> Turns:
        *_, context, role, text = next(rows)
        remaining = (build_message(*row[-2:]) for row in rows)
        if context is None:
            return Turns(chain([build_message(role, text)], remaining))
        previous = build_message(role, text) if context["skipped"] else None
        return Turns(remaining, previous=previous, **context)

    def render_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, rows in groupby(iter_row_tuples(batches), itemgetter(0, 1)):
            segment = build_turns(rows)
            is_only_segment = segment.reach_end and not segment.skipped
            fragment_batches = batch_by_size(
                render(segment), lambda fragment: len(fragment[0]), chars_per_part
            )
            batch_pairs = pairwise(
                chain([next(fragment_batches, [])], fragment_batches, [None])
            )
            for part, (fragments, next_fragments) in enumerate(batch_pairs):
                yield *key, part, is_only_segment and not part and not next_fragments, *_concat_fragments(
                    fragments
                )

    segment = F.coalesce(
        F.expr(f"turn div {turns_per_segment}"), F.lit(_LAST_SEGMENT)
    ).alias("segment")
    text_cols = (text_or_empty(name).alias(name) for name in ("role", "text"))
    segmented_df = turns_df.select("conv_id", segment, "turn", *text_cols)
    sorted_df = (
        segmented_df.unionByName(
            _build_segment_headers(segmented_df), allowMissingColumns=True
        )
        .repartition("conv_id", "segment")
        .sortWithinPartitions(
            "conv_id", "segment", F.isnull("context"), "turn", "role", "text"
        )
        .select("conv_id", "segment", "context", "role", "text")
    )
    return map_batches(
        sorted_df,
        lambda batches: _iter_column_batches(render_parts(batches)),
        f"{_conv_id_ddl(turns_df)}, {_PARTS_SCHEMA}",
    )


def summarize_formatted_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse and summarize text in the ``INSTRUCT`` format to audit the training input.

    Returns per ``conv_id``: ``n_turns``; ``turns_sha256``, a hash of each turn's role and text, both
    newline-terminated; ``loss_chars`` and ``loss_sha256``, the length and hash of the unescaped text
    covered by the loss mask; and ``formatted_chars``. Unparseable text raises an error.

    Single-row conversations are summarized map-side. Only multi-part conversations have their text
    shuffled, each streaming through one task, because partial SHA-256 hashes cannot be merged.
    """
    parts_df = formatted_df.select(
        "conv_id", "segment", "part", "is_whole", "text", "loss_spans"
    )

    def summarize_single_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for *key, is_whole, text, loss_spans in iter_row_tuples(batches):
            if is_whole:
                yield *key, is_whole, "", None, _summarize([(text, loss_spans)])
            else:
                yield *key, is_whole, text, loss_spans, None

    def finalize_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in groupby(iter_row_tuples(batches), itemgetter(0)):
            _, summary, *first_part = next(rows)
            remaining = (row[2:] for row in rows)
            yield conv_id, *(
                summary.values()
                if summary
                else _summarize(chain([first_part], remaining))
            )

    schema = (
        f"{_conv_id_ddl(parts_df)}, {_PARTS_SCHEMA}, summary struct<{_SUMMARY_SCHEMA}>"
    )
    sorted_df = (
        map_batches(
            parts_df,
            lambda batches: _iter_column_batches(summarize_single_part(batches)),
            schema,
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment", "part")
        .select("conv_id", "summary", "text", "loss_spans")
    )
    schema = f"{_conv_id_ddl(parts_df)}, {_SUMMARY_SCHEMA}"
    return map_batches(
        sorted_df,
        lambda batches: _iter_column_batches(finalize_summaries(batches)),
        schema,
    )


def _build_segment_headers(turns_df: DataFrame) -> DataFrame:
    """Return the ``context`` and preceding turn for each segment of multi-segment conversations."""
    conversations_df = turns_df.groupBy("conv_id").agg(
        (F.min("segment") < F.max("segment")).alias("is_long")
    )
    # Materialize so Spark knows this side is small and avoids shuffling other conversations' text.
    multi_segment_df = materialize(conversations_df.filter("is_long"))
    segments_df = (
        join_null_safe(turns_df, multi_segment_df, ["conv_id"], "left_semi")
        .groupBy("conv_id", "segment")
        .agg(
            F.count("*").alias("turns"),
            F.max(F.struct("turn", "role", "text")).alias("last"),
        )
    )
    window = Window.partitionBy("conv_id").orderBy("segment")
    context = F.struct(
        (F.sum("turns").over(window) - F.col("turns")).alias("skipped"),
        F.lead("turns").over(window).isNull().alias("reach_end"),
    )
    prev_turn_cols = (
        F.lag(f"last.{name}").over(window).alias(name) for name in ("role", "text")
    )
    return segments_df.select(
        "conv_id", "segment", context.alias("context"), *prev_turn_cols
    )


def _iter_column_batches(rows: Iterator[tuple]) -> Iterator[Iterable]:
    def estimate_size(row: tuple) -> int:
        return _ROW_OVERHEAD_CHARS + sum(
            len(value) for value in row if isinstance(value, str)
        )

    return (zip(*batch) for batch in batch_by_size(rows, estimate_size, _BATCH_CHARS))


def _conv_id_ddl(df: DataFrame) -> str:
    return f"conv_id {df.schema['conv_id'].dataType.simpleString()}"


def _concat_fragments(fragments: list[Fragment]) -> tuple[str, list[tuple[int, int]]]:
    spans, offset = [], 0
    for text, in_loss_mask in fragments:
        if in_loss_mask and text:
            spans.append((offset, offset + len(text)))
        offset += len(text)
    return "".join(text for text, _ in fragments), spans


def _summarize(parts: Iterable[tuple]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    buffer = ""
    for text, loss_spans in parts:
        formatted_chars += len(text)
        loss_text = "".join(
            INSTRUCT.unescape(text[s["start"] : s["end"]]) for s in loss_spans
        )
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
        buffer, offset = buffer + text, 0
        while turn := _INSTRUCT_TURN_RE.match(buffer, offset):
            role = (
                turn.lastgroup
                if turn["role"] is None
                else INSTRUCT.unescape(turn["role"])
            )
            turns_hash.update(
                f"{role}\n{INSTRUCT.unescape(turn[turn.lastgroup])}\n".encode()
            )
            n_turns, offset = n_turns + 1, turn.end()
        buffer = buffer[offset:]
    if buffer:
        raise ValueError(
            f"a conversation does not parse after its first {n_turns} turns"
        )
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
