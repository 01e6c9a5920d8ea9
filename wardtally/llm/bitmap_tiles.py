"""Find similar sets within a single tile of the Jaccard join.

Each set is hashed into a bitmap. Every bit that differs between two bitmaps implies a shingle that
is in only one of the sets, so the popcount of their XOR gives an upper bound on the overlap. Only
pairs that pass this filter are verified by intersecting their sorted shingles.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from wardtally.llm.arrays import (
    flatten_lists,
    lengths_to_offsets,
    lengths_to_segment_ids,
    sum_segments,
)
from wardtally.llm.components import find_component_roots

BITS_PER_SHINGLE = 4
LINKS_SCHEMA = "profile binary, root binary, n_links bigint"


def link_tiles(
    min_percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the component ``root`` and linked document count of each linked set, per tile."""
    for batch in batches:
        tiles, similar_pairs = batch["members"], []
        offsets = lengths_to_offsets(tiles.value_lengths())
        for offset, tile, one_sided in zip(
            offsets, tiles, batch["one_sided"].to_pylist()
        ):
            pairs = _get_candidate_pairs(tile.values, one_sided)
            similar_pairs.append(
                offset + filter_similar_pairs(tile.values, pairs, min_percent)
            )
        left, right = np.concatenate(similar_pairs, axis=1)
        members = tiles.flatten()
        profiles = members.field("profile")
        doc_counts = members.field("copies").to_numpy()
        n_links = np.zeros(len(members), np.int64)
        np.add.at(n_links, left, doc_counts[right])
        np.add.at(n_links, right, doc_counts[left])
        roots = profiles.take(find_component_roots(left, right, len(members)))
        links = pa.record_batch(
            {"profile": profiles, "root": roots, "n_links": n_links}
        )
        yield links.filter(n_links > 0)


def _get_candidate_pairs(members: pa.StructArray, one_sided: bool) -> np.ndarray:
    """Return this tile's candidate pairs, excluding those that another tile compares."""
    in_home_band = members.field("at_home").to_numpy(zero_copy_only=False)
    is_candidate = np.triu(in_home_band[:, None] | in_home_band, 1)
    if not one_sided:
        sides = members.field("side").to_numpy()
        is_candidate &= sides[:, None] != sides
    earlier_cohorts, lengths = flatten_lists(members.field("earlier"))
    if len(earlier_cohorts) > 1:
        cohorts, cohort_indices = np.unique(earlier_cohorts, return_inverse=True)
        membership = np.zeros((len(members), len(cohorts)), np.float32)
        membership[lengths_to_segment_ids(lengths), cohort_indices] = 1
        is_candidate &= membership @ membership.T == 0
    return np.array(is_candidate.nonzero())


def filter_similar_pairs(
    members: pa.StructArray, pairs: np.ndarray, min_percent: int
) -> np.ndarray:
    """Keep the similar pairs. ``pairs`` must have one pair per column, sorted by first member."""
    if not pairs.size:
        return pairs
    shingles, lengths = flatten_lists(members.field("shared"))
    size_sums = members.field("size").to_numpy()[pairs].sum(axis=0)
    min_overlap = -(-size_sums * min_percent // (100 + min_percent))
    is_candidate = compute_overlap_bounds(shingles, lengths, pairs) >= min_overlap
    pairs = pairs[:, is_candidate]
    return pairs[
        :, _count_overlaps(shingles, lengths, pairs) >= min_overlap[is_candidate]
    ]


def compute_overlap_bounds(
    shingles: np.ndarray, lengths: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Compute an upper bound on each pair's overlap, using XOR bitmaps of their shingles."""
    num_words = 1 + lengths.max() * BITS_PER_SHINGLE // 64
    bits = shingles % (64 * num_words)
    bitmaps = np.zeros((len(lengths), num_words), np.uint64)
    masks = np.uint64(1) << (bits % 64).astype(np.uint64)
    np.bitwise_xor.at(
        bitmaps.reshape(-1),
        lengths_to_segment_ids(lengths) * num_words + bits // 64,
        masks,
    )
    hamming_distances = np.bitwise_count(bitmaps[pairs[0]] ^ bitmaps[pairs[1]]).sum(
        axis=1, dtype=np.int64
    )
    return (lengths[pairs].sum(axis=0) - hamming_distances) // 2


def _count_overlaps(
    shingles: np.ndarray, lengths: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes of sorted sets, with one batched binary search per left set."""
    sets = np.split(shingles, np.cumsum(lengths)[:-1])
    overlaps = np.zeros(pairs.shape[1], np.int64)
    for left, start, count in zip(
        *np.unique(pairs[0], return_index=True, return_counts=True)
    ):
        right_indices = pairs[1, start : start + count]
        probes = np.concatenate([sets[right] for right in right_indices])
        is_match = (
            sets[left].take(sets[left].searchsorted(probes), mode="clip") == probes
        )
        overlaps[start : start + count] = sum_segments(
            is_match, lengths_to_offsets(lengths[right_indices])
        )
    return overlaps
