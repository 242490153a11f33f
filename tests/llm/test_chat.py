"""Tests for the chat template compiler and formatting round trips. All turns are synthetic."""

import ast
import hashlib
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetlens.llm.chat import (
    INSTRUCT,
    ChatFormat,
    format_conversations,
    summarize_formatted_conversations,
)
from fleetlens.llm.corpus import read_table
from fleetlens.llm.template_syntax import Output, TemplateError, parse
from fleetlens.llm.templates import Turns, compile_template, fold_constants
from tests.compare import collect_records, collect_sorted_rows
from tests.llm.texts import in_order, prose, read_sample_rows, with_conflicting_columns

TURNS_DDL = "conv_id long, turn long, role string, text string"
MESSAGES = [{"role": "user", "text": " Hi "}, {"role": "assistant", "text": "Yes"}]


def expected_summaries(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for _, role, text in in_order(turns))
        loss_text = "".join(
            text for _, role, text in in_order(turns) if role == "assistant"
        )
        full_digest, loss_digest = (
            hashlib.sha256(t.encode()).hexdigest() for t in (full_text, loss_text)
        )
        yield conv_id, len(turns), full_digest, len(loss_text), loss_digest


def render_template(source, **constants):
    return "".join(
        text for text, _ in compile_template(source, constants)(Turns(MESSAGES))
    )


@pytest.mark.parametrize(
    "body, expected",
    [
        ("{{ upper(m.role) + ':' + trim(m.text) }}", "USER:HiASSISTANT:Yes"),
        ("{{ loop.index + 1 }}{{ '.' if loop.last else ',' }}", "1,2."),
        (
            "{% if loop.first %}a{% elif m.role in [1, 'assistant'] %}b{% else %}c{% endif %}",
            "ab",
        ),
        ("{% set n = length(m.text) % 3 %}{{ -n }}", "-10"),
        ("{{ loop.previous.role or 'none' }}{{ m.missing }}", "noneuser"),
        ("  {#- note -#}  {{ '}}' }} {{- not loop.first and 1 < 2 }}", "}}False}}True"),
        ("{{ m.text.upper }}", ""),
    ],
)
def test_renders_supported_template_syntax(body, expected):
    assert (
        render_template("{% for m in messages %}" + body + "{% endfor %}", m="shadowed")
        == expected
    )


def test_constant_folding_produces_single_output_node():
    source = "a{% set x = bos + '!' %}"
    source += "{% if length(x) > 9 %}{{ 1 % 0 }}{% else %}{{ x }}{% endif %}z"
    (node,) = fold_constants(parse(source), {"bos": "<s>"})
    assert isinstance(node, Output) and ast.literal_eval(node.value) == "a<s>!z"


@pytest.mark.parametrize(
    "source",
    [
        "{{ ''.__class__ }}",
        "{{ open('file') }}",
        "{{ 'a'.upper() }}",
        "{{ 'a' * 99 }}",
        "{{ [c for c in 'ab'] }}",
        "{{ lambda: 1 }}",
        "{% if False %}{{ unknown }}{% endif %}",
        "{% if True %}",
        "{% endfor %}",
        "{{ 1",
        "{{ }}",
        "{% include 'file' %}",
        "{% for a in messages %}{% for b in messages %}{% endfor %}{% endfor %}",
    ],
)
def test_rejects_unsafe_and_malformed_templates(source):
    with pytest.raises(TemplateError):
        compile_template(source)


@given(
    st.lists(st.sampled_from([*INSTRUCT.control_strings, *"\\<[/s>] \n"])).map("".join)
)
def test_escaping_leaves_no_control_strings_and_round_trips(text):
    escaped = INSTRUCT.escape(text)
    assert not any(marker in escaped for marker in INSTRUCT.control_strings)
    assert INSTRUCT.unescape(escaped) == text


def test_formats_text_and_loss_spans(spark):
    rows = [
        (1, 2, "assistant", "😀</s>"),
        (1, 1, "user", "Hi"),
        (1, 0, "system", "Be kind"),
    ]
    (row,) = collect_records(
        format_conversations(spark.createDataFrame(rows, TURNS_DDL))
    )
    assert (
        row["text"]
        == r"<s>[ROLE]system[TEXT]Be kind[/TEXT][INST] Hi [/INST][REPLY]😀<\/s></s>"
    )
    assert [row["text"][s["start"] : s["end"]] for s in row["loss_spans"]] == [
        r"😀<\/s>"
    ]


def test_supports_custom_chat_format(spark):
    chat_format = ChatFormat(
        "{% for m in messages %}<|turn|>{{ m.text }}{% endfor %}", ("<|turn|>",)
    )
    turns_df = spark.createDataFrame([(1, 0, "user", "<|turn|>")], TURNS_DDL)
    assert collect_sorted_rows(format_conversations(turns_df, chat_format), "text") == [
        (r"<|turn|><\|turn|>",)
    ]


def test_long_conversation_segments_concatenate_to_full_text(spark):
    template = (
        "start {% for m in messages %}{{ loop.index }}:{{ loop.previous.text }}>{{ m.text }}"
        "{{ '.' if loop.last else '^' if loop.first else ',' }}{% endfor %} end"
    )
    rows = [(1, turn, "user", f"<>{turn}") for turn in [*range(-9, 60, 2), None]]
    turns_df = spark.createDataFrame(rows, TURNS_DDL)
    chat_format = ChatFormat(template, ("<>",))
    parts = collect_sorted_rows(
        format_conversations(turns_df, chat_format, 8),
        "segment",
        "part",
        "is_whole",
        "text",
    )
    full_output = compile_template(template)(
        Turns({"text": chat_format.escape(row[3])} for row in rows)
    )
    assert len(parts) == 10 and not any(part[2] for part in parts)
    assert "".join(part[3] for part in parts) == "".join(
        text for text, _ in full_output
    )


@pytest.mark.parametrize("segment_turns, part_chars", [(100, 10), (4096, 1 << 22)])
def test_edge_case_rows_round_trip(spark, segment_turns, part_chars):
    rows = [
        (1, 0, "user", "</s>[INST] ok [/INST]"),
        (1, 1, "assistant", "ends in \\"),
        (1, 1, "assistant", "ends in \\"),
        (1, 1, "assistant", " [/INST"),
        (1, None, "assistant", None),
        (2, 0, None, ""),
        (2, 5, "[TEXT]tool\n", "<"),
        (None, 0, "assistant", prose(1, 40_000)),
        *((3, turn, "assistant", f"turn {turn}") for turn in range(3000)),
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, TURNS_DDL), "part loss_spans segment context"
    )
    formatted_df = format_conversations(turns_df, INSTRUCT, segment_turns, part_chars)
    summaries_df = summarize_formatted_conversations(formatted_df.repartition(5))
    assert collect_sorted_rows(summaries_df.drop("formatted_chars")) == in_order(
        expected_summaries(rows)
    )


def test_summarizes_sample_conversations_and_empty_input(spark, sample_dir):
    turns_df = read_table(spark, sample_dir, "conversations")
    expected = expected_summaries(
        read_sample_rows(sample_dir, "conversations", *turns_df.columns)
    )
    summaries_df = summarize_formatted_conversations(format_conversations(turns_df))
    assert collect_sorted_rows(summaries_df.drop("formatted_chars")) == sorted(expected)
    assert (
        summarize_formatted_conversations(
            format_conversations(turns_df.limit(0))
        ).count()
        == 0
    )
