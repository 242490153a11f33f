"""A compressed file format for token ids that supports random access.

Token ids are split into fixed-size chunks. Each chunk is transposed into four byte planes, and
each plane is stored as one zstandard frame with a checksum. The high-order planes are nearly or
entirely constant, so they compress far better than if interleaved with the low-order bytes.

    frames          planes 0 to 3 of chunk 0, planes 0 to 3 of chunk 1, ...
    chunk index     uint64: start offset of each frame, then the end offset of the last one
    document index  per document: int64 id, null flag for the id, int64 token count
    footer          uint64 chunk count, uint64 document count, uint32 tokens per chunk, "TOKP"

All numbers are little-endian.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

from fleetlens.llm.tokenizer import TOKEN_ID_DTYPE

_MAGIC = b"TOKP"
_FOOTER = struct.Struct("<QQI4s")
_OFFSET_DTYPE = np.dtype("<u8")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("length", "<i8")])
_NUM_BYTE_PLANES = TOKEN_ID_DTYPE.itemsize


class TokenWriter:
    """Appends documents to a stream, buffering less than one chunk of token ids between calls."""

    def __init__(self, stream: pa.NativeFile, chunk_tokens: int):
        self.n_documents = self.n_tokens = 0
        self._stream = stream
        self._chunk_tokens = chunk_tokens
        self._compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self._pending = np.empty(0, TOKEN_ID_DTYPE)
        self._frame_offsets = [0]
        self._document_index: list[bytes] = []

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ids and per-document token counts."""
        entries = np.empty(len(lengths), _DOCUMENT_DTYPE)
        entries["doc_id"] = doc_ids.fill_null(0).to_numpy()
        entries["is_null"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
        entries["length"] = lengths
        self._document_index.append(entries.tobytes())
        self.n_documents += len(lengths)
        self.n_tokens += len(token_ids)
        self._pending = np.concatenate([self._pending, token_ids])
        while len(self._pending) >= self._chunk_tokens:
            self._write_chunk()

    def finish(self) -> None:
        """Flush the last chunk, then write the indexes and the footer."""
        if len(self._pending):
            self._write_chunk()
        n_chunks = len(self._frame_offsets) // _NUM_BYTE_PLANES
        self._stream.write(np.array(self._frame_offsets, _OFFSET_DTYPE).tobytes())
        self._stream.write(b"".join(self._document_index))
        self._stream.write(
            _FOOTER.pack(n_chunks, self.n_documents, self._chunk_tokens, _MAGIC)
        )

    def _write_chunk(self) -> None:
        chunk, self._pending = np.split(self._pending, [self._chunk_tokens])
        for plane in np.ascontiguousarray(
            chunk.view(np.uint8).reshape(-1, _NUM_BYTE_PLANES).T
        ):
            size = self._stream.write(self._compressor.compress(plane))
            self._frame_offsets.append(self._frame_offsets[-1] + size)


class TokenReader:
    """Random-access reader for a token file.

    Attributes:
        doc_ids: The id of each document.
        lengths: The token count of each document.
        starts: The token offset of each document within the file.
    """

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - _FOOTER.size
        footer = (
            file.read_at(_FOOTER.size, footer_offset) if footer_offset >= 0 else b""
        )
        if not footer.endswith(_MAGIC):
            raise ValueError("not a complete token file")
        n_chunks, n_documents, self._chunk_tokens, _ = _FOOTER.unpack(footer)
        n_offsets = n_chunks * _NUM_BYTE_PLANES + 1
        index_size = (
            n_offsets * _OFFSET_DTYPE.itemsize + n_documents * _DOCUMENT_DTYPE.itemsize
        )
        index_bytes = file.read_at(index_size, footer_offset - index_size)
        entries = np.frombuffer(
            index_bytes, _DOCUMENT_DTYPE, offset=n_offsets * _OFFSET_DTYPE.itemsize
        )
        self._frame_offsets = np.frombuffer(
            index_bytes, _OFFSET_DTYPE, n_offsets
        ).tolist()
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self.doc_ids = pa.array(
            entries["doc_id"].copy(), mask=entries["is_null"].copy()
        )
        self.lengths = entries["length"].copy()
        self.starts = np.cumsum(self.lengths) - self.lengths

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at offsets ``[start, stop)``, reading only the chunks needed."""
        first_chunk, offset = divmod(start, self._chunk_tokens)
        chunks = map(
            self._read_chunk, range(first_chunk, -(-stop // self._chunk_tokens))
        )
        return np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *chunks])[
            offset : offset + stop - start
        ]

    def _read_chunk(self, index: int) -> np.ndarray:
        base, *ends = self._frame_offsets[
            index * _NUM_BYTE_PLANES : (index + 1) * _NUM_BYTE_PLANES + 1
        ]
        data = self._file.read_at(ends[-1] - base, base)
        frames = (
            data[start - base : end - base] for start, end in zip([base, *ends], ends)
        )
        planes = [
            np.frombuffer(self._decompressor.decompress(f), np.uint8) for f in frames
        ]
        return np.stack(planes, axis=1).view(TOKEN_ID_DTYPE).ravel()
