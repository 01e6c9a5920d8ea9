"""Build word shingle sets and find the shingles that occur in more than one set.

A shingle is a 64-bit hash of its words. A set's id is a 128-bit hash of its sorted shingles, so any
number of duplicate documents map to a single set.

Most shingles occur once, and shuffling each with its document would cost several times the corpus
size. Instead, sets are hash-partitioned into *blocks*. Each block emits one short list of shingle
counts per *bucket* of the hash space, and receives the global counts of those that are shared. Even
a shingle that occurs in most documents therefore costs only one entry per block.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import first, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from wardtally.llm.arrays import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    lengths_to_segment_ids,
    find_run_starts,
    make_text_udf,
    iter_text_slices,
)
from wardtally.llm.rows import hash_bucket, row_key
from wardtally.llm.words import Words, hash_ngrams

BLOCK_TEXT_BYTES = 4 << 20
BUCKET_SHINGLES = 1 << 20

_LINKABLE_FIELDS = {
    "profile": pa.binary(),
    "size": pa.int64(),
    "shared": pa.list_(pa.int64()),
    "prefix": pa.list_(pa.int64()),
}


def iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles in sorted order.

    A text with fewer than ``shingle_words`` words has one shingle, or none if it has no words.
    """
    for text_slice in iter_text_slices(texts):
        words = Words.of(text_slice)
        word_counts = np.diff(words.offsets)
        # Zero padding between texts completes the single shingle of a short text.
        padded = np.zeros(
            len(words.starts) + shingle_words * len(text_slice), np.uint64
        )
        padded[
            np.arange(len(words.starts))
            + shingle_words * lengths_to_segment_ids(word_counts)
        ] = words.hashes()
        ngrams = hash_ngrams(padded, shingle_words).view(np.int64)
        starts = lengths_to_offsets(word_counts + shingle_words)[:-1]
        ends = starts + np.maximum(word_counts - shingle_words + 1, word_counts > 0)
        for start, end in zip(starts.tolist(), ends.tolist()):
            shingles = np.sort(ngrams[start:end])
            yield shingles[find_run_starts(shingles)]


def assign_set_ids(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Return each document's ``row`` key, ``n_bytes``, ``set_id`` and ``n_shingles``."""
    fingerprint_udf = make_text_udf(
        partial(_fingerprint_sets, shingle_words), "set_id binary, n_shingles bigint"
    )
    fingerprints = documents.select(
        row_key(),
        octet_length("text").alias("n_bytes"),
        fingerprint_udf("text").alias("set"),
    )
    return fingerprints.select("row", "n_bytes", "set.*")


def find_linkable_sets(
    documents: DataFrame, fingerprints: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Find the distinct sets with enough shared shingles to be similarity join candidates.

    ``fingerprints`` is the materialised result of :func:`assign_set_ids`. It determines the number
    of blocks and buckets.

    Returns:
        ``set_id``, its document count as ``copies``, its ``size``, its sorted ``shared`` shingles,
        and its ``prefix``: enough of the rarest shared shingles to overlap the prefix of any
        similar set. Sets with the same size and shared shingles have the same ``profile``, as they
        are equally similar to any other set.
    """
    corpus_totals = fingerprints.agg(F.sum("n_bytes"), F.sum("n_shingles")).first()
    n_bytes, n_shingles = (total or 0 for total in corpus_totals)
    n_blocks = max(
        n_bytes // BLOCK_TEXT_BYTES,
        fingerprints.sparkSession.sparkContext.defaultParallelism,
    )
    # Shingles are counted by bucket plus 32 more hash bits. A collision only overestimates their
    # frequency, so no similar pair is missed.
    shift = 32 - max(n_blocks // 2, n_shingles // BUCKET_SHINGLES).bit_length()

    deduplicate = partial(_deduplicate_partition, shingle_words)
    sets_by_block = (
        documents.select("text")
        .mapInArrow(deduplicate, "set_id binary, copies bigint, text string")
        .withColumn("block", hash_bucket("set_id", n_blocks))
        .repartition("block")
        .groupBy("block", "set_id")
        .agg(
            F.sum("copies").alias("copies"),
            first("text", ignorenulls=True).alias("text"),
        )
        .groupBy("block")
    )
    counts_schema = "block int, bucket int, keys array<int>, counts array<int>"
    block_counts = sets_by_block.applyInArrow(
        lambda sets: _count_shingles_by_bucket(sets, shingle_words, shift),
        counts_schema,
    )
    shared_counts = block_counts.groupBy("bucket").applyInArrow(
        _sum_shingle_counts, counts_schema
    )
    return sets_by_block.cogroup(shared_counts.groupBy("block")).applyInArrow(
        lambda sets, totals: _filter_linkable_sets(
            sets, totals, shingle_words, shift, min_percent
        ),
        from_arrow_schema(
            pa.schema({"set_id": pa.binary(), "copies": pa.int64(), **_LINKABLE_FIELDS})
        ),
    )


def _fingerprint_sets(shingle_words: int, texts: pa.Array) -> pa.StructArray:
    fingerprints = [
        (xxhash.xxh3_128_digest(shingles.tobytes()), len(shingles))
        for shingles in iter_shingle_sets(texts, shingle_words)
    ]
    return pa.array(
        fingerprints, pa.struct({"set_id": pa.binary(), "n_shingles": pa.int64()})
    )


def _deduplicate_partition(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one text per set in a partition, as a text is cheaper to shuffle than its shingles."""
    seen_ids: set[bytes] = set()
    for batch in batches:
        set_ids = (
            _fingerprint_sets(shingle_words, batch["text"])
            .field("set_id")
            .dictionary_encode()
        )
        _, first_indices, doc_counts = np.unique(
            set_ids.indices, return_index=True, return_counts=True
        )
        distinct_ids = set_ids.dictionary.to_pylist()
        already_seen = np.array([set_id in seen_ids for set_id in distinct_ids])
        text = batch["text"].take(pa.array(first_indices, mask=already_seen))
        seen_ids.update(distinct_ids)
        yield pa.record_batch(
            {"set_id": set_ids.dictionary, "copies": doc_counts, "text": text}
        )


def _iter_block_sets(sets: pa.Table, shingle_words: int) -> Iterator[np.ndarray]:
    for texts in sets["text"].chunks:
        yield from iter_shingle_sets(texts, shingle_words)


def _count_shingles_by_bucket(
    sets: pa.Table, shingle_words: int, shift: int
) -> pa.Table:
    """Count a block's shingles and return one row of keys and counts per bucket."""
    shingles = np.concatenate(list(_iter_block_sets(sets, shingle_words)))
    keys, counts = np.unique(shingles >> shift, return_counts=True)
    starts = find_run_starts(keys >> 32)
    offsets = np.append(starts, len(keys))
    return pa.table(
        {
            "block": pa.repeat(sets["block"][0], len(starts)),
            "bucket": (keys[starts] >> 32).astype(np.int32),
            "keys": to_list_array(keys.astype(np.int32), offsets),
            "counts": to_list_array(counts.astype(np.int32), offsets),
        }
    )


def _sum_shingle_counts(held: pa.Table) -> pa.Table:
    """Sum a bucket's counts across blocks and return the totals of each block's shared shingles."""
    (keys, lengths), (counts, _) = flatten_lists(held["keys"]), flatten_lists(
        held["counts"]
    )
    _, key_indices = np.unique(keys, return_inverse=True)
    totals = np.bincount(key_indices, counts)[key_indices]
    shared_indices = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(shared_indices, lengths_to_offsets(lengths))
    totals = np.minimum(totals[shared_indices], np.iinfo(np.int32).max).astype(np.int32)
    list_columns = {
        "keys": to_list_array(keys[shared_indices], offsets),
        "counts": to_list_array(totals, offsets),
    }
    shared_counts = pa.table(
        {"block": held["block"], "bucket": held["bucket"], **list_columns}
    )
    return shared_counts.filter(np.diff(offsets) > 0)


def _filter_linkable_sets(
    sets: pa.Table, totals: pa.Table, shingle_words: int, shift: int, min_percent: int
) -> pa.Table:
    (keys, lengths), (counts, _) = flatten_lists(totals["keys"]), flatten_lists(
        totals["counts"]
    )
    buckets = np.repeat(totals["bucket"].to_numpy().astype(np.int64), lengths)
    keys, first_indices = np.unique(
        buckets << 32 | keys.view(np.uint32), return_index=True
    )
    counts = counts[first_indices]

    candidate_indices, candidate_fields = [], []
    for row_index, shingles in enumerate(
        _iter_block_sets(sets, shingle_words) if len(keys) else ()
    ):
        shingle_keys = shingles >> shift
        positions = keys.searchsorted(shingle_keys)
        is_shared = keys.take(positions, mode="clip") == shingle_keys
        shared = shingles[is_shared]
        min_overlap = -(-len(shingles) * min_percent // 100)
        if len(shared) >= min_overlap > 0:
            by_frequency = shared[
                np.argsort(counts[positions[is_shared]], kind="stable")
            ]
            prefix = by_frequency[: len(shared) - min_overlap + 1]
            profile = xxhash.xxh3_128_digest(shared.tobytes(), seed=len(shingles))
            candidate_indices.append(row_index)
            candidate_fields.append((profile, len(shingles), shared, prefix))
    candidates = sets.select(["set_id", "copies"]).take(
        pa.array(candidate_indices, pa.int64())
    )
    columns = pa.array(candidate_fields, pa.struct(_LINKABLE_FIELDS)).flatten()
    return pa.table(
        [*candidates.columns, *columns], [*candidates.column_names, *_LINKABLE_FIELDS]
    )
