"""Test token counts and packed IDs against the tokenizers library's full-text encoding."""

import json
from collections import Counter, defaultdict
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, prose
from wardtally.llm import packing, queries, vocabularies
from wardtally.llm.arrays import sum_segments
from wardtally.llm.packing import (
    Piece,
    TieredPool,
    assemble_sequences,
    balance_steps,
    pack_documents,
)
from wardtally.llm.token_counts import BpeTokenCounter, count_tokens
from wardtally.llm.token_ids import ChunkEncoder
from wardtally.llm.vocabularies import ChunkCache, get_tokenizer_path

COUNTING_TOKENIZER_PATH = get_tokenizer_path(queries.COUNTING_TOKENIZER)
PACKING_TOKENIZER_PATH = get_tokenizer_path(queries.PACKING_TOKENIZER)
TOKENIZER_DEFINITIONS = {
    path: Path(path.removeprefix("file:")).read_text()
    for path in (COUNTING_TOKENIZER_PATH, PACKING_TOKENIZER_PATH)
}
REFERENCE_TOKENIZERS = {
    path: Tokenizer.from_str(definition)
    for path, definition in TOKENIZER_DEFINITIONS.items()
}
COUNTER = BpeTokenCounter(TOKENIZER_DEFINITIONS[COUNTING_TOKENIZER_PATH])
CHUNK_CACHES = {
    path: ChunkCache(ChunkEncoder(definition))
    for path, definition in TOKENIZER_DEFINITIONS.items()
}

EDGE_CASE_ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, prose(1, 30_000)]),
    (3, "one"),
    (3, "more"),
    (None, "anon"),
]
FRAGMENTS = [
    *"aaB1 \n\t.,!?'|éΣ\u0301\u00a0\u2003\u0085日😀",
    "the",
    "'s",
    "'ll",
    "<|endoftext|>",
]
LATIN = st.text(st.characters(max_codepoint=0x24F, categories=["L"]))
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2) | LATIN).map("".join)


def encode_with_reference(tokenizer_path: str, text: str | None) -> list[int]:
    return (
        REFERENCE_TOKENIZERS[tokenizer_path]
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def assert_pieces_cover_documents(
    pieces: list[dict], ids_by_doc: dict[int, np.ndarray]
) -> None:
    covered_tokens = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert piece["start"] == covered_tokens[piece["doc_id"]]
        covered_tokens[piece["doc_id"]] += piece["length"]
        piece_ids = ids_by_doc[piece["doc_id"]][
            piece["start"] : covered_tokens[piece["doc_id"]]
        ]
        assert piece["ids_crc32"] == crc32(piece_ids)
        assert piece["doc_tokens"] == len(ids_by_doc[piece["doc_id"]])
    assert covered_tokens == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}


def assert_sequences_are_contiguous(pieces: list[dict]) -> dict[int, int]:
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (
            piece["offset"] == sequence_lengths[piece["sequence_id"]]
            and piece["length"] > 0
        )
        sequence_lengths[piece["sequence_id"]] += piece["length"]
        assert sequence_lengths[piece["sequence_id"]] <= piece["tier"]
    return sequence_lengths


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, max_size=4))
def test_bpe_token_counts_match_reference(texts):
    counts, offsets = ChunkCache(COUNTER).apply(pa.array(texts, pa.string()))
    expected = [
        len(encode_with_reference(COUNTING_TOKENIZER_PATH, text)) for text in texts
    ]
    assert sum_segments(np.frombuffer(counts, "<u4"), offsets // 4).tolist() == expected


@settings(deadline=None, max_examples=300)
@given(TEXTS, st.sampled_from([COUNTING_TOKENIZER_PATH, PACKING_TOKENIZER_PATH]))
def test_chunked_encoding_matches_full_text_encoding(text, path):
    ids, _ = CHUNK_CACHES[path].apply(pa.array([text]))
    assert np.frombuffer(ids, "<u4").tolist() == encode_with_reference(path, text)


def test_cache_resets_when_full_and_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(vocabularies, "_MEMO_BYTES", 2000)
    monkeypatch.setattr(vocabularies, "_SLOT_BITS", 2)
    cache = ChunkCache(COUNTER)
    for text in (prose(seed, 50) for seed in range(30)):
        counts, _ = cache.apply(pa.array([text]))
        assert np.frombuffer(counts, "<u4").sum() == len(
            encode_with_reference(COUNTING_TOKENIZER_PATH, text)
        )
        assert cache.held_bytes() < 4000


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="plain byte-level"):
        BpeTokenCounter(TOKENIZER_DEFINITIONS[PACKING_TOKENIZER_PATH])
    with pytest.raises(ValueError, match="byte-level tokenizers"):
        BpeTokenCounter(json.dumps({"pre_tokenizer": {"type": "Metaspace"}}))


def test_token_counts_on_edge_cases(spark):
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(encode_with_reference(COUNTING_TOKENIZER_PATH, text)),
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        collect_sorted_rows(
            count_tokens(
                create_documents_df(spark, EDGE_CASE_ROWS), COUNTING_TOKENIZER_PATH
            )
        ),
        expected,
    )


def test_token_counts_on_sample_data(spark, small_dir):
    texts = collect_sorted_rows(
        queries.read_corpus_table(spark, small_dir), "doc_id", "text"
    )
    counts = [
        (doc_id, len(encode_with_reference(COUNTING_TOKENIZER_PATH, text)))
        for doc_id, text in texts
    ]
    result = collect_sorted_rows(
        queries.token_counts(spark, small_dir), "doc_id", "n_tokens", "over_limit"
    )
    assert result == [(doc_id, count, count > 1024) for doc_id, count in counts]


def test_pool_fills_gaps_from_shorter_tiers_before_splitting():
    pool = TieredPool([4, 16])
    for doc_id, length in enumerate([20, 9, 6, 1, 3, 2]):
        pool.route(Piece(doc_id, memoryview(b""), 0, length, length))
    windows = [
        (tier, [(piece.doc_id, piece.start, piece.length) for piece in window])
        for tier, window in pool.full_windows()
    ]
    assert windows == [
        (16, [(0, 0, 16)]),
        (16, [(1, 0, 9), (2, 0, 6), (3, 0, 1)]),
        (4, [(0, 16, 4)]),
        (4, [(4, 0, 3), (5, 0, 1)]),
    ]
    assert pool.remainder() == [Piece(5, memoryview(b""), 1, 1, 2)]


@pytest.mark.parametrize("pool_tokens", [1, 10**6])
def test_packs_each_token_exactly_once_on_edge_cases(spark, pool_tokens):
    packed_df = pack_documents(
        create_documents_df(spark, EDGE_CASE_ROWS),
        PACKING_TOKENIZER_PATH,
        2,
        (8, 64),
        pool_tokens,
    )
    pieces = packed_df.toArrow().to_pylist()
    packed_tokens = Counter(
        (piece["doc_id"], piece["doc_tokens"], *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(
            np.frombuffer(piece["ids"], "<u4").tolist(), piece["start"]
        )
    )
    documents = [
        (doc_id, [*encode_with_reference(PACKING_TOKENIZER_PATH, text), 2])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in documents
        for indexed_token in enumerate(ids)
    )
    sequence_lengths = assert_sequences_are_contiguous(pieces)
    assert sum(length not in (8, 64) for length in sequence_lengths.values()) <= 1


def test_packs_sample_data_with_at_most_one_padded_sequence(spark, small_dir):
    texts = collect_sorted_rows(
        queries.read_corpus_table(spark, small_dir), "doc_id", "text"
    )
    ids_by_doc = {
        doc_id: np.array(
            [*encode_with_reference(PACKING_TOKENIZER_PATH, text), 2], "<u4"
        )
        for doc_id, text in texts
    }
    pieces = queries.packing_plan(spark, small_dir).toArrow().to_pylist()
    assert_pieces_cover_documents(pieces, ids_by_doc)
    lengths = Counter(assert_sequences_are_contiguous(pieces).values())
    assert (
        lengths[1024]
        and lengths.total() - lengths[256] - lengths[1024] - lengths[4096] <= 1
    )


def test_packs_task_remainders_hierarchically(spark, configure, monkeypatch):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(packing, "TEAM_REMAINDERS", 3)
    rows = [(seed, prose(seed, seed % 30)) for seed in range(60)]
    documents_df = create_documents_df(spark, rows).repartition(12)
    pieces = (
        pack_documents(documents_df, PACKING_TOKENIZER_PATH, 2, (256,), keep_ids=False)
        .toArrow()
        .to_pylist()
    )
    ids_by_doc = {
        doc_id: np.array(
            [*encode_with_reference(PACKING_TOKENIZER_PATH, text), 2], "<u4"
        )
        for doc_id, text in rows
    }
    assert_pieces_cover_documents(pieces, ids_by_doc)
    sequence_lengths = assert_sequences_are_contiguous(pieces)
    assert (
        len(sequence_lengths) == -(-sum(map(len, ids_by_doc.values())) // 256)
        and "ids" not in pieces[0]
    )


def test_steps_are_full_and_balanced_and_sequences_are_padded(spark):
    rows = [(seed, prose(seed, seed % 40)) for seed in range(400)]
    packed_df = pack_documents(
        create_documents_df(spark, rows), PACKING_TOKENIZER_PATH, 2, (32, 128)
    )
    sequences = assemble_sequences(balance_steps(packed_df, 2, 256), pad_id=7).collect()
    costs_by_step = defaultdict(lambda: ([], []))
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) == sequence.tier and set(ids[sum(sequence.lengths) :]) <= {7}
        cost = sum(length**2 for length in sequence.lengths)
        costs_by_step[sequence.tier, sequence.step][sequence.device].append(cost)
    for (tier, step), (device0_costs, device1_costs) in costs_by_step.items():
        if (tier, step + 1) in costs_by_step:
            assert len(device0_costs) == len(device1_costs) == 256 // tier
            assert abs(sum(device0_costs) - sum(device1_costs)) <= 0.1 * sum(
                device0_costs
            )
    assert sum(sum(sequence.lengths) for sequence in sequences) == sum(
        len(encode_with_reference(PACKING_TOKENIZER_PATH, text)) + 1 for _, text in rows
    )


def test_empty_tables(spark):
    assert count_tokens(
        create_documents_df(spark, []), COUNTING_TOKENIZER_PATH
    ).isEmpty()
    assert balance_steps(
        pack_documents(create_documents_df(spark, []), PACKING_TOKENIZER_PATH, 2)
    ).isEmpty()
