"""Language-independent document statistics that distinguish prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa

from wardtally.llm.arrays import lengths_to_segment_ids, find_run_starts, sum_segments
from wardtally.llm.words import Words, hash_ngrams

# Byte classes. Any byte that is not listed is a symbol.
_BYTE_CLASSES = {
    "symbol": b"",
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "non_ascii": bytes(range(0x80, 0x100)),
    "digit": string.digits.encode(),
    "space": b" \t\x0b\x0c\r",
    "line_feed": b"\n",
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "quote": b"\"'()-",
}
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values())
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 20


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return per-text values keyed by statistic name. Values are finite even for empty texts."""
    words = Words.of(texts, lower=False)
    n_bytes = np.diff(words.byte_offsets)
    n_words = np.diff(words.offsets)
    hashes = words.hashes()
    text_ids = lengths_to_segment_ids(n_words)

    def divide_by_word_count(totals: np.ndarray) -> np.ndarray:
        return totals / np.maximum(n_words, 1)

    def mean(values: np.ndarray) -> np.ndarray:
        return divide_by_word_count(sum_segments(values, words.offsets))

    bin_indices = np.repeat(np.arange(len(texts)) * len(_BYTE_CLASSES), n_bytes)
    bin_indices += np.frombuffer(words.data.translate(_BYTE_CLASS_TABLE), np.uint8)
    histogram = np.bincount(
        bin_indices, minlength=len(texts) * len(_BYTE_CLASSES)
    ).reshape(len(texts), -1)
    class_counts = dict(zip(_BYTE_CLASSES, histogram.T))
    n_letters = (
        class_counts["lower_case"]
        + class_counts["upper_case"]
        + class_counts["non_ascii"]
    )

    repeats_previous = np.zeros(len(hashes), bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    mean_word_bytes = mean(words.lengths)
    statistics = {
        "bytes": n_bytes - 1,
        "words": n_words,
        "words_per_line": n_words / class_counts["line_feed"],
        "letter_share": n_letters / n_bytes,
        **{
            f"{byte_class}_share": count / n_bytes
            for byte_class, count in class_counts.items()
        },
        "word_bytes": mean_word_bytes,
        "word_bytes_variance": mean(np.square(words.lengths))
        - np.square(mean_word_bytes),
        "one_byte_words": mean(words.lengths == 1),
        "short_words": mean(words.lengths <= _SHORT_WORD_BYTES),
        "long_words": mean(words.lengths >= _LONG_WORD_BYTES),
        "echoed_words": mean(repeats_previous),
    }
    words_remaining = words.offsets[1:][text_ids] - np.arange(len(hashes))
    for size in (1, 2, 5):
        is_complete = words_remaining >= size
        repeats, max_repeats = _count_repeated_ngrams(
            hash_ngrams(hashes, size)[is_complete], text_ids[is_complete], len(texts)
        )
        statistics[f"repeated_{size}_grams"] = divide_by_word_count(repeats)
        statistics[f"top_{size}_gram_repeats"] = divide_by_word_count(max_repeats)
    return statistics


def _count_repeated_ngrams(
    ngrams: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total and per-n-gram maximum repeat count, excluding first occurrences."""
    id_bits = n_texts.bit_length()
    keys = np.sort(text_ids.astype(np.uint64) << (64 - id_bits) | ngrams >> id_bits)
    duplicates = keys[1:][keys[1:] == keys[:-1]]
    text_ids = (duplicates >> (64 - id_bits)).astype(np.int64)
    starts = find_run_starts(duplicates)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(
        max_repeats, text_ids[starts], np.diff(starts, append=len(duplicates))
    )
    return np.bincount(text_ids, minlength=n_texts), max_repeats
