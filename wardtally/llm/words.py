"""Vectorised word splitting and hashing over the UTF-8 bytes of a batch of texts."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardtally.llm.arrays import to_binary_array, flatten_strings, lengths_to_offsets

WHITESPACE = b" \t\n\x0b\x0c\r"

# Constants from the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts.

    Attributes:
        data: The concatenated texts as bytes, each followed by a line feed.
        byte_offsets: Start offset of each text in ``data``, followed by the end offset.
        separators: The delimiter bytes, which must include the line feed.
        starts: Start offset of each word in ``data``.
        lengths: Length of each word in bytes.
        offsets: Index of each text's first word, followed by the total word count.
    """

    data: bytes
    byte_offsets: np.ndarray
    separators: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = WHITESPACE, *, lower: bool = True
    ) -> Self:
        """Split non-null texts on ``separators``, lowercasing ASCII letters by default."""
        data, byte_offsets = flatten_strings(
            pc.binary_join_element_wise(texts.cast("string"), "", "\n")
        )
        word_byte_table = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(b"\0" + data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[::2].copy()
        lengths = boundaries[1::2] - boundaries[::2]
        offsets = np.searchsorted(starts, byte_offsets)
        data = data.lower() if lower else data
        return cls(data, byte_offsets, separators, starts, lengths, offsets)

    def spellings(self) -> pa.BinaryArray:
        """Return the bytes of each word."""
        return to_binary_array(
            self.data.translate(None, self.separators), lengths_to_offsets(self.lengths)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        return hash_spans(self.data, self.starts, self.lengths)


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span, computed in 8-byte blocks. Spans must be non-empty."""
    blocks = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        return _mix(
            (blocks[offsets] << (64 - 8 * np.minimum(remaining, 8)))
            ^ (remaining * _GOLDEN_GAMMA)
        )

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_blocks)
    first_block = lengths_to_offsets(extra_blocks)[:-1]
    block_offsets = 8 * (
        1 + np.arange(len(span_ids)) - np.repeat(first_block, extra_blocks)
    )
    np.add.at(
        hashes,
        span_ids,
        hash_blocks(
            starts[span_ids] + block_offsets, lengths[span_ids] - block_offsets
        ),
    )
    return hashes


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` values starting at each position, zero-padding past the end."""
    ngram_hashes = hashes.copy()
    for step in range(1, size):
        ngram_hashes *= _GOLDEN_GAMMA
        ngram_hashes[:-step] += hashes[step:]
    return _mix(ngram_hashes)


def _mix(values: np.ndarray) -> np.ndarray:
    values ^= values >> 30
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values
