"""Broadcast a tokenizer definition to workers and cache tokenization results per distinct word."""

import os
from array import array
from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from wardtally import files
from wardtally.llm.arrays import to_binary_array, flatten_strings
from wardtally.llm.words import hash_spans

_SLOT_BITS = 22
_MEMO_BYTES = 64 << 20

_BYTES = [bytes([value]) for value in range(256)]
_IS_LETTER = bytes(byte.isalpha() for byte in _BYTES)
_IS_VISIBLE = bytes(b"!" <= byte <= b"~" for byte in _BYTES)
_IS_SPACE = bytes(byte.isspace() for byte in _BYTES)
_IS_PUNCTUATION = bytes(byte in b".,;:!?" for byte in _BYTES)
# Lead bytes of the two-byte and three-byte UTF-8 ranges that contain no whitespace.
_IS_TWO_BYTE_LEAD = bytes(b"\xc3" <= byte <= b"\xdf" for byte in _BYTES)
_IS_THREE_BYTE_LEAD = bytes(
    b"\xe4" <= byte <= b"\xef" or byte == b"\xe0" for byte in _BYTES
)

Tokenize = Callable[[str], bytes]


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder`` (default: the local ``$TOKENIZER_DIR``)."""
    return f"{folder or 'file:' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def find_chunk_boundaries(data: bytes) -> np.ndarray:
    """Flag the offsets, the end included, at which byte-level tokenizers always start a new word.

    Those are white space after a visible character, and a stop or comma after an ASCII letter.
    """

    def byte_mask(table: bytes) -> np.ndarray:
        return np.frombuffer(data.translate(table), bool)

    is_boundary = np.zeros(len(data) + 1, bool)
    inner = is_boundary[:-1]
    inner[1:] = byte_mask(_IS_VISIBLE)[:-1]
    inner[2:] |= byte_mask(_IS_TWO_BYTE_LEAD)[:-2]
    inner[3:] |= byte_mask(_IS_THREE_BYTE_LEAD)[:-3]
    inner &= byte_mask(_IS_SPACE)
    inner[1:] |= byte_mask(_IS_LETTER)[:-1] & byte_mask(_IS_PUNCTUATION)[1:]
    return is_boundary


def require_chunkable(definition: dict) -> None:
    """Raise ``ValueError`` if splitting a text into chunks could change how it is tokenized."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if last_step.get("type") != "ByteLevel" or last_step["add_prefix_space"]:
        raise ValueError(
            "Only byte-level tokenizers that add no prefix space are supported"
        )
    for token in definition["added_tokens"]:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        if (
            is_context_sensitive
            or find_chunk_boundaries(token["content"].encode()).any()
        ):
            raise ValueError(
                f"The added token {token['content']!r} reaches across words"
            )


class ChunkCache:
    """Splits texts into word-sized chunks and caches the result of ``tokenize`` for each.

    Each chunk hashes to one slot, and hits are verified by comparing bytes. The cache is cleared
    when full. Evictions and hash collisions only affect performance, never results.
    """

    def __init__(self, tokenize: Tokenize):
        self._tokenize = tokenize
        self._forget()

    def apply(self, texts: pa.Array) -> tuple[bytes, np.ndarray]:
        """Return the concatenated results for all chunks and each text's offset into them."""
        if self.held_bytes() > _MEMO_BYTES:
            self._forget()
        data, byte_offsets = flatten_strings(texts)
        is_boundary = find_chunk_boundaries(data)
        is_boundary[byte_offsets] = True
        starts = np.flatnonzero(is_boundary)
        slots = hash_spans(data, starts[:-1], np.diff(starts)) >> (64 - _SLOT_BITS)
        entry_ids = self._entries_of(
            to_binary_array(data, starts), slots.view(np.int64)
        )
        results, offsets = flatten_strings(self._results.take(entry_ids))
        return results, offsets[np.searchsorted(starts, byte_offsets)]

    def held_bytes(self) -> int:
        """Return the size of the cached chunks and results in bytes."""
        return self._chunks.size() + self._results.size()

    def _forget(self) -> None:
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._chunks, self._results = _ByteStringStore(), _ByteStringStore()

    def _entries_of(self, chunks: pa.BinaryArray, slots: np.ndarray) -> np.ndarray:
        entry_ids = self._slots[slots]
        misses = pc.indices_nonzero(
            pc.not_equal(self._chunks.take(entry_ids), chunks)
        ).to_numpy()
        encoded_misses = chunks.take(misses).dictionary_encode()
        new_chunks = encoded_misses.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._results.add(
            [self._tokenize(chunk.decode(errors="replace")) for chunk in new_chunks]
        )
        entry_ids[misses] = (
            self._chunks.add(new_chunks) + encoded_misses.indices.to_numpy()
        )
        self._slots[slots[misses]] = entry_ids[misses]
        return entry_ids


class _ByteStringStore:
    """Stores byte strings in a contiguous buffer to avoid per-object overhead. Entry 0 is empty."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = array("i", [0, 0])

    def add(self, strings: list[bytes]) -> int:
        first_id = len(self._offsets) - 1
        self._offsets.extend(accumulate(map(len, strings), initial=self._offsets.pop()))
        self._data += b"".join(strings)
        return first_id

    def take(self, entry_ids: np.ndarray) -> pa.BinaryArray:
        return to_binary_array(self._data, self._offsets).take(entry_ids)

    def size(self) -> int:
        return len(self._data) + self._offsets.itemsize * len(self._offsets)


class BroadcastTokenizer:
    """A tokenizer definition that is broadcast once and initialised once per Python worker."""

    def __init__(
        self, spark: SparkSession, path: str, set_up: Callable[[str], Tokenize]
    ):
        definition = files.read_text(spark, path)
        set_up(definition)
        self._set_up = set_up
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def memo(self) -> ChunkCache:
        """Return this worker's cache, which is stored in and freed with its copy of the broadcast."""
        worker_state = self._shared.value
        if "memo" not in worker_state:
            worker_state["memo"] = ChunkCache(self._set_up(worker_state["definition"]))
        return worker_state["memo"]
