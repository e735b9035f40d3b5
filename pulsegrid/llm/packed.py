"""Pack texts into one contiguous byte array for vectorised processing with NumPy."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class PackedTexts(NamedTuple):
    """Concatenated texts, where text *i* is ``data[offsets[i] : offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


def pack(texts: pa.Array) -> PackedTexts:
    """Pack a binary array without copying its bytes. The array must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return PackedTexts(data, offsets - offsets[0])


def binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a binary array from consecutive slices of ``data`` with the given lengths."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive slice, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + lengths[i])`` for every ``i``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_by_bytes(
    batch: pa.RecordBatch, column: str, n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into slices with about ``n_bytes`` of ``column`` each."""
    if batch.num_rows:
        lengths = pc.binary_length(batch[column]).to_numpy()
        starts = np.flatnonzero(
            np.diff(lengths_to_offsets(lengths)[:-1] // n_bytes, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def byte_class(members: bytes) -> bytes:
    """Build a byte membership lookup table for `in_byte_class`."""
    return bytes(byte in members for byte in range(256))


def in_byte_class(data: np.ndarray, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a `byte_class`."""
    return np.frombuffer(data.tobytes().translate(table), bool)


def lower_case_words(
    texts: PackedTexts, word_bytes: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Return ASCII-lowercased words (maximal runs of a `byte_class`) and their start offsets."""
    in_word = in_byte_class(texts.data, word_bytes)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
    delimiters = bytes(byte for byte in range(256) if not word_bytes[byte])
    word_data = texts.data.tobytes().translate(bytes(range(256)).lower(), delimiters)
    return (
        binary_array(np.frombuffer(word_data, np.uint8), inclusive_ends - starts + 1),
        starts,
    )


def as_bytes(values: pa.Array) -> list[bytes]:
    """Convert a binary array to a list of ``bytes``, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()
