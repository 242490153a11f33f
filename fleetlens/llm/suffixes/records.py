"""Fixed-width records, stored as rows of a byte matrix and compared lexicographically."""

from collections.abc import Sequence

import numpy as np
import zstandard

# Below this many records, compression is not worth the overhead.
_MIN_COMPRESSED_RECORDS = 128


def min_byte_width(max_value: int) -> int:
    """Return the number of bytes needed to store integers up to ``max_value``."""
    return (int(max_value).bit_length() + 7) // 8


def to_records(numbers: np.ndarray, width: int | None = None) -> np.ndarray:
    """Encode unsigned integers as big-endian records, by default of the smallest width that fits."""
    width = width or min_byte_width(numbers.max(initial=1))
    return numbers.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - width :]


def concat_fields(*fields: np.ndarray) -> np.ndarray:
    """Concatenate fields into records, like ``np.hstack`` but copying whole fields, not bytes."""
    fields = [field for field in fields if field.shape[1]]
    records = np.empty(len(fields[0]), [("", f"V{field.shape[1]}") for field in fields])
    for name, field in zip(records.dtype.names, fields):
        records[name] = field.view(records.dtype[name])[:, 0]
    return records.view(np.uint8).reshape(-1, records.itemsize)


def to_numbers(records: np.ndarray) -> np.ndarray:
    """Decode records of at most eight bytes as ``uint64`` values."""
    return _pad_to_word(records).view(">u8")[:, 0].astype(np.uint64)


def to_indexes(records: np.ndarray) -> np.ndarray:
    """Decode records of at most eight bytes as ``int64`` values."""
    return to_numbers(records).view(np.int64)


def dense_ranks(records: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each record.

    Each pass sorts on one machine word, made of the current rank and the next few bytes, and starts
    a new rank wherever adjacent words differ.
    """
    records = _pad_to_word(records)
    words = to_numbers(records[:, :8])
    order = np.argsort(words)
    ranks = np.zeros(len(records), np.uint64)
    offset = 8
    words = words.take(order)
    while True:
        ranks[1:] = words[1:] != words[:-1]
        np.cumsum(ranks, out=ranks)
        step = min(8 - min_byte_width(len(records)), records.shape[1] - offset)
        if not step:
            break
        offset += step
        words = to_numbers(records[:, offset - 8 : offset]).take(order)
        words &= np.uint64(256**step - 1)
        words |= ranks << np.uint64(8 * step)
        # The words are already nearly sorted, which makes the stable sort fast.
        permutation = np.argsort(words, kind="stable")
        order = order.take(permutation)
        words = words.take(permutation)
    result = np.empty(len(records), np.int64)
    result[order] = ranks.view(np.int64)
    return result


def pack(records: np.ndarray) -> bytes:
    """Serialize records, compressing larger batches in columnar order to group similar bytes."""
    count, width = records.shape
    if count < _MIN_COMPRESSED_RECORDS:
        return bytes([width, False]) + records.tobytes()
    return bytes([width, True]) + zstandard.compress(
        np.ascontiguousarray(records.T), level=1
    )


def unpack(payloads: Sequence[bytes]) -> np.ndarray:
    """Deserialize and concatenate one or more payloads of the same record width, in order."""
    width = payloads[0][0]

    def decode_payload(payload: bytes) -> bytes | np.ndarray:
        if not payload[1]:
            return payload[2:]
        columns = np.frombuffer(zstandard.decompress(payload[2:]), np.uint8).reshape(
            width, -1
        )
        return np.ascontiguousarray(columns.T)

    return np.frombuffer(b"".join(map(decode_payload, payloads)), np.uint8).reshape(
        -1, width
    )


def pack_indexes(numbers: np.ndarray) -> bytes:
    """Serialize non-negative integers into a single payload."""
    return pack(to_records(numbers))


def unpack_indexes(payload: bytes) -> np.ndarray:
    """Deserialize a payload produced by ``pack_indexes``."""
    return to_indexes(unpack([payload]))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def _pad_to_word(records: np.ndarray) -> np.ndarray:
    """Left-pad records with zeros if they are narrower than a machine word."""
    count, width = records.shape
    if width >= 8:
        return records
    padded = np.zeros((count, 8), np.uint8)
    padded[:, 8 - width :].view(f"V{width}")[:] = records.view(f"V{width}")
    return padded
