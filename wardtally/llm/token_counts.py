"""Count byte-pair encoding (BPE) tokens without materialising them.

Each word starts as a linked list with one symbol per byte. A heap orders adjacent pairs by merge
rank, and the lowest-ranked pair is merged until none remain. The token count is the initial number
of symbols minus the number of merges.
"""

import json
import re
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers.pre_tokenizers import ByteLevel

from wardtally.llm.arrays import sum_segments, make_text_udf
from wardtally.llm.rows import text_or_empty
from wardtally.llm.vocabularies import BroadcastTokenizer, require_chunkable
from wardtally.operators.columns import require_columns


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Count the tokens in each document's full text, in one pass without a shuffle.

    ``tokenizer_file`` is a byte-level BPE in the JSON format of the ``tokenizers`` library. Counts
    match that library's: no special tokens are added, and any in the text count as one token each.
    Extra columns are ignored, and empty input gives empty output.

    Returns:
        One row per input row, including duplicates and null ids: ``doc_id``, ``n_bytes`` in UTF-8
        and ``n_tokens``. Both counts are 0 for a null or empty text.
    """
    require_columns(documents, ["doc_id", "text"], "The corpus")
    tokenizer = BroadcastTokenizer(
        documents.sparkSession, tokenizer_file, BpeTokenCounter
    )

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        counts, offsets = tokenizer.memo().apply(texts)
        return pa.array(sum_segments(np.frombuffer(counts, "<u4"), offsets // 4))

    return documents.select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        make_text_udf(count_batch_tokens, "bigint")("text").alias("n_tokens"),
    )


class BpeTokenCounter:
    """Counts the tokens in short texts using a tokenizer's ranked BPE merges."""

    def __init__(self, definition_json: str):
        definition = json.loads(definition_json)
        require_chunkable(definition)
        model = definition["model"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        is_plain = (
            definition["pre_tokenizer"].get("use_regex")
            and not definition["normalizer"]
        )
        if (
            not is_plain
            or "merges" not in model
            or any(map(model.get, unsupported_options))
        ):
            raise ValueError("Tokens can be counted only for a plain byte-level BPE")
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        special_tokens = sorted(
            (token["content"] for token in definition["added_tokens"]), reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._words = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def __call__(self, text: str) -> bytes:
        """Return the token count as a little-endian 32-bit integer."""
        segments = self._special.split(text)
        count = len(segments) - 1
        for segment in segments:
            for word, _ in self._words(segment):
                count += len(word) - self.merges_in(word)
        return count.to_bytes(4, "little")

    def merges_in(self, word: str) -> int:
        """Count the BPE merges that apply to a word encoded as one character per byte."""
        get_rank = self._ranks.get
        heap = [
            (rank, left)
            for left, rank in enumerate(map(get_rank, pairwise(word)), 1)
            if rank is not None
        ]
        heapify(heap)
        # None is the sentinel at both ends, and also marks symbols removed by a merge.
        symbols = [None, *word, None]
        prev_index = list(range(-1, len(word) + 1))
        next_index = list(range(1, len(word) + 3))
        n_merges = 0
        while heap:
            rank, left = heappop(heap)
            right = next_index[left]
            if (
                symbols[left] is None
                or get_rank((symbols[left], symbols[right])) != rank
            ):
                continue
            n_merges += 1
            merged = symbols[left] = symbols[left] + symbols[right]
            symbols[right] = None
            previous = prev_index[left]
            following = next_index[right]
            next_index[left], prev_index[following] = following, left
            if (rank := get_rank((symbols[previous], merged))) is not None:
                heappush(heap, (rank, previous))
            if (rank := get_rank((merged, symbols[following]))) is not None:
                heappush(heap, (rank, left))
        return n_merges
