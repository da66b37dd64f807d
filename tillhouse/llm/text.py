"""Convert Arrow text columns to bytes and words without a Python object per word. Nulls are treated as empty text."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import sizes_to_offsets

# Tasks process whole texts in blocks of about this many bytes to bound memory usage.
BLOCK_BYTES = 4 << 20

WHITESPACE = string.whitespace.encode()
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into evenly sized blocks of about ``block_bytes`` bytes of ``text``."""
    for batch in batches:
        offsets = sizes_to_offsets(byte_lengths(batch["text"]) + 1)
        boundaries = np.unique(
            np.searchsorted(
                offsets,
                np.linspace(
                    0, offsets[-1], max(1, round(offsets[-1] / block_bytes)) + 1
                ),
            )
        )
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch[start:end]


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    return (text.as_py() for text in _to_binary(texts))


def iter_strings(texts: pa.Array) -> Iterator[str]:
    """Iterate over the texts as strings. Spark strings may contain invalid UTF-8, which is replaced with U+FFFD."""
    return (text.decode(errors="replace") for text in iter_utf8_bytes(texts))


def concat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and each text's byte offset."""
    texts = _to_binary(texts)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array, separators: bytes) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts, lower-casing A-Z, and return a flat array of words and each text's offset into it."""
    empty = pa.scalar(b"", pa.large_binary())
    space = pa.scalar(b" ", pa.large_binary())
    data, text_offsets = concat_bytes(
        pc.binary_join_element_wise(_to_binary(texts), empty, space)
    )
    translation_table = bytes.maketrans(
        string.ascii_uppercase.encode() + separators,
        string.ascii_lowercase.encode() + b" " * len(separators),
    )
    normalized = data.tobytes().translate(translation_table)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(normalized, np.uint8) != ord(" "), prepend=False)
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(ends - starts)),
        pa.py_buffer(normalized.translate(None, b" ")),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ), np.searchsorted(starts, text_offsets)


def _to_binary(texts: pa.Array) -> pa.Array:
    return texts.cast(pa.large_binary()).fill_null(b"")
