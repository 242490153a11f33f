"""Tests for tokenization and lossless round trips through token files."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetlens.llm import jobs
from fleetlens.llm.token_files import read_token_files, write_token_files
from fleetlens.llm.token_format import TokenReader, TokenWriter
from fleetlens.llm.tokenizer import TOKEN_ID_DTYPE, Vocabulary, encode, word_vocabulary
from tests.compare import collect_sorted_rows
from tests.llm.texts import (
    documents,
    in_order,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\xa0",
    "\u0301",
    "Σ",
    "İ",
    "'s",
    "'",
    "1",
    "<|endoftext|>",
]


def serialize_token_ids(ids: np.ndarray, chunk_tokens: int) -> bytes:
    stream = pa.BufferOutputStream()
    writer = TokenWriter(stream, chunk_tokens)
    writer.append(pa.array([7]), ids, np.array([len(ids)]))
    writer.finish()
    return stream.getvalue().to_pybytes()


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(plain_ids, texts):
    ids, lengths = encode(pa.array(["skipped", *texts])[1:], word_vocabulary(), 2)
    expected = [[*plain_ids(text), 2] for text in texts]
    assert [
        part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
    ] == expected


def test_encode_with_whitespace_preserving_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids, lengths = encode(pa.array(["a  b\n", ""]), Vocabulary(path), 9)
    assert ids.tolist() == [*Tokenizer.from_file(path).encode("a  b\n").ids, 9, 9]
    assert lengths.tolist() == [len(ids) - 1, 1]


@given(st.lists(st.integers(0, 2**32 - 1), min_size=1), st.integers(1, 9), st.data())
def test_reads_arbitrary_token_ranges(ids, chunk_tokens, data):
    reader = TokenReader(
        pa.BufferReader(
            serialize_token_ids(np.array(ids, TOKEN_ID_DTYPE), chunk_tokens)
        )
    )
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert reader.read(start, stop).tolist() == ids[start:stop]


def test_compresses_below_two_bytes_per_token_and_detects_corruption(plain_ids):
    ids = np.array(plain_ids(prose(1, 20_000)), TOKEN_ID_DTYPE)
    content = serialize_token_ids(ids, 1 << 16)
    assert len(content) < 2 * len(ids)
    with pytest.raises(ValueError, match="not a complete"):
        TokenReader(pa.BufferReader(content[:-1]))
    # One byte is corrupted on purpose.
    corrupted = content[:500] + bytes([content[500] ^ 1]) + content[501:]
    with pytest.raises(zstandard.ZstdError):
        TokenReader(pa.BufferReader(corrupted)).read(0, 1)


def test_edge_case_rows_round_trip_across_multiple_files(spark, tmp_path, plain_ids):
    rows = make_edge_case_rows() + [(i, prose(i, 50)) for i in range(200)]
    docs = with_conflicting_columns(documents(spark, rows), "ids start file")
    output_dir = tmp_path / "my tokens"
    manifest = write_token_files(docs, str(output_dir), word_vocabulary(), 2, 100, 5000)
    assert manifest.count() > 4
    (output_dir / "0000000-00000-999999.tok").write_bytes(b"what a lost executor left")

    actual = collect_sorted_rows(
        read_token_files(spark, str(output_dir)), "start", "doc_id", "n_tokens", "ids"
    )
    expected = [
        (i, np.array([*plain_ids(text), 2], TOKEN_ID_DTYPE).tobytes())
        for i, text in rows
    ]
    assert in_order([(doc_id, ids) for _, doc_id, _, ids in actual]) == in_order(
        expected
    )
    assert [row[1] for row in actual] == [doc_id for doc_id, _ in in_order(expected)]
    assert [row[0] for row in actual] == [
        0,
        *np.cumsum([row[2] for row in actual])[:-1],
    ]


def test_empty_input(spark, tmp_path):
    assert (
        write_token_files(
            documents(spark, []), str(tmp_path), word_vocabulary(), 2
        ).count()
        == 0
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_sample_corpus_report_matches_reference(spark, sample_dir, plain_ids):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ):
        ids = np.array([*plain_ids(text), 2], TOKEN_ID_DTYPE)
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted_rows(jobs.token_binary_output(spark, sample_dir)) == expected
