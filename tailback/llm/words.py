"""Vectorized word splitting and hashing for batches of texts, without creating a Python object per word."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tailback.llm.arrays import (
    ArrowColumn,
    flatten_bytes,
    mix64,
    offsets_to_row_indices,
)

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Terminates each text's last word and line, and keeps an eight-byte read in bounds from any offset in the text.
_PADDING = "\n" * 8
# Longer words are rare enough that hashing them individually is faster than another vectorized pass.
_LONG_WORD_BYTES = 32


def is_not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask that is False for ASCII whitespace (space, and tab through carriage return)."""
    return (data != 0x20) & (data - np.uint8(0x09) > 4)


def is_ascii_alphanumeric(data: np.ndarray) -> np.ndarray:
    return ((data | 0x20) - np.uint8(ord("a")) < 26) | (data - np.uint8(ord("0")) < 10)


def to_padded_bytes(
    texts: ArrowColumn, padding: str = _PADDING
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``padding`` to each text and return the UTF-8 bytes and offsets. Null texts are treated as empty."""
    return flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), padding, "")
    )


def read_leading_bytes(
    data: np.ndarray, starts: np.ndarray, counts: np.ndarray | int
) -> np.ndarray:
    """Read up to eight bytes as a uint64 from each start offset in a ``to_padded_bytes`` buffer."""
    strided_view = np.ndarray((max(len(data) - 7, 0),), "<u8", data, strides=(1,))
    return strided_view[starts] & _LEADING_BYTE_MASKS[np.minimum(counts, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span in a ``to_padded_bytes`` buffer."""
    hashes = mix64(
        read_leading_bytes(data, starts, lengths)
        + lengths.astype(np.uint64) * ODD_MULTIPLIER
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        hashes[pending] = mix64(
            hashes[pending]
            + read_leading_bytes(
                data, starts[pending] + offset, lengths[pending] - offset
            )
        )
        pending = pending[lengths[pending] > offset + 8]
    for span in pending.tolist():
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` values starting at each position, zero-padding past the end."""
    ngram_hashes = hashes.copy()
    for step in range(1, size):
        ngram_hashes *= ODD_MULTIPLIER
        ngram_hashes[:-step] += hashes[step:]
    return ngram_hashes


class Words:
    """Word spans in a batch of texts, where a word is a maximal run of word bytes.

    ``starts`` and ``ends`` are byte offsets into ``data``, and ``bounds`` holds per-text offsets into the words.
    """

    def __init__(
        self,
        texts: ArrowColumn,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = is_not_space,
    ):
        self.data, self.byte_bounds = to_padded_bytes(texts)
        boundaries = np.flatnonzero(np.diff(is_word_byte(self.data), prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.lengths = self.ends - self.starts
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    @classmethod
    def ascii_lower(cls, texts: ArrowColumn) -> "Words":
        """Lowercase ASCII letters and split on whitespace."""
        return cls(pc.ascii_lower(texts))

    @classmethod
    def normalized(cls, texts: ArrowColumn) -> "Words":
        """Split into lowercase words, dropping ASCII punctuation."""
        return cls(
            pc.utf8_lower(texts),
            lambda data: is_ascii_alphanumeric(data) | (data >= 0x80),
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text that contains each word."""
        return offsets_to_row_indices(self.bounds)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` consecutive words within a single text."""
        return np.flatnonzero(
            np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))
            >= size
        )

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes spanned by each half-open range ``[start, end)`` of word indices."""
        data = self.data.tobytes()
        return [
            data[start:end]
            for start, end in zip(
                self.starts[starts].tolist(), self.ends[ends - 1].tolist()
            )
        ]
