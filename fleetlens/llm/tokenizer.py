"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fleetlens.llm.corpus import text_or_empty
from fleetlens.llm.workers import with_batch_results

# Token ids are stored in binary columns as packed little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")
SLICE_BYTES = 2 << 20

_ID_LIST_TYPE = pa.list_(pa.uint32())
_MAX_CACHED_WORDS = 750_000
_WORDS_PER_CALL = 256


@dataclass(frozen=True)
class Vocabulary:
    """A reference to a tokenizer file.

    Attributes:
        path: The path to the file, which must be accessible from every executor.
        by_word: Whether the tokenizer drops whitespace and encodes words independently. If so, each
            distinct word is encoded only once, which gives the same ids several times faster.
    """

    path: str
    by_word: bool = False


def word_vocabulary(folder: str | None = None) -> Vocabulary:
    """Return the lowercase 49,408-token BPE vocabulary.

    ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    return Vocabulary(os.path.join(folder, "word_bpe_49k.json"), by_word=True)


def tokenize(docs: DataFrame, vocabulary: Vocabulary, eos_id: int) -> DataFrame:
    """Add or replace the ``ids`` column with the token ids of ``text``, followed by ``eos_id``.

    Text is never truncated, and null text is treated as empty.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [ids_to_binary_array(*encode(texts, vocabulary, eos_id))]

    return with_batch_results(
        docs, encode_batch, [text_or_empty()], "ids binary", SLICE_BYTES
    )


def encode(
    texts: pa.Array, vocabulary: Vocabulary, eos_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated token ids and per-text token counts, with ``eos_id`` after each text."""
    ids, ends = _get_encoder(vocabulary).encode(texts)
    # Arrow would otherwise retain the memory used by its hash tables and word lists.
    pa.default_memory_pool().release_unused()
    return (
        np.insert(ids, ends, eos_id).astype(TOKEN_ID_DTYPE, copy=False),
        np.diff(ends, prepend=0) + 1,
    )


def ids_to_binary_array(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split token ids into binary values with the given token counts, without copying them."""
    offsets = pa.array(
        np.append(0, np.cumsum(lengths)) * TOKEN_ID_DTYPE.itemsize, pa.int32()
    )
    buffers = [None, offsets.buffers()[1], pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


class _Encoder:
    """A tokenizer with a bounded cache of token ids per word.

    The cache keeps the first words seen, which tend to be the most frequent.
    """

    def __init__(self, vocabulary: Vocabulary):
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(vocabulary.path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = vocabulary.by_word
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text."""
        if not self._by_word:
            encodings = (
                self._tokenizer.encode(t.as_py(), add_special_tokens=False)
                for t in texts
            )
            id_lists = pa.array(
                [np.array(enc.ids, TOKEN_ID_DTYPE) for enc in encodings], _ID_LIST_TYPE
            )
            return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[1:]
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        id_lists = self._look_up(words.dictionary).take(words.indices)
        return (
            id_lists.values.to_numpy(),
            id_lists.offsets.to_numpy()[word_lists.offsets.to_numpy()[1:]],
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        # Arrow builds a hash table from the second argument, so pass the smaller array there.
        matches = pc.index_in(self._words, words)
        indices = np.full(len(words), -1)
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        is_cache_miss = indices < 0
        new_words = words.filter(is_cache_miss)
        indices[is_cache_miss] = len(self._words) + np.arange(len(new_words))
        batch_starts = range(0, len(new_words), _WORDS_PER_CALL)
        new_ids = (
            self._encode_words(new_words.slice(i, _WORDS_PER_CALL))
            for i in batch_starts
        )
        word_ids = pa.concat_arrays([self._word_ids, *new_ids])
        if len(word_ids) <= _MAX_CACHED_WORDS:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                word_ids,
            )
        return word_ids.take(indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.uint32()))


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> _Encoder:
    return _Encoder(vocabulary)
