"""Pack documents into training sequences of several lengths.

Attention cost is quadratic in sequence length, so short documents do not all get the longest
context window. Each is routed to the smallest *tier* (length bucket) that fits it. Tiers are packed
longest first, and leftover space in their sequences is filled from the shorter tiers. Finally, each
tier's sequences are grouped into training steps that balance the load across devices.

Each task tokenizes and packs its own partition. Only its *remainder*, which is shorter than one
sequence, is shuffled. Remainders are grouped and repacked the same way until at most one is left.
"""

import math
from bisect import bisect_right, insort
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched, pairwise
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wardtally.llm.arrays import iter_text_slices
from wardtally.llm.rows import hash_bucket
from wardtally.llm.token_ids import ID_BYTES, ChunkEncoder
from wardtally.llm.vocabularies import BroadcastTokenizer
from wardtally.operators.columns import require_columns
from wardtally.operators.groups import GroupedFrame
from wardtally.operators.joins import aggregate_by, union_all
from wardtally.scratch import materialise, materialise_lookup

TIERS = (256, 1024, 4096)
POOL_TOKENS = 4_000_000
TEAM_REMAINDERS = 1024

_INTEGER_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "tier",
)
_PACKED_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_INTEGER_COLUMNS, pa.int64()),
        "ids": pa.binary(),
        "full": pa.bool_(),
    }
)
_PIECES_PER_BATCH = 1000
# Sequence id bit layout, from high to low: level, partition id, per-partition counter.
_LEVEL_SHIFT, _TASK_SHIFT = 57, 32
_get_length = attrgetter("length")


class Piece(NamedTuple):
    """A contiguous span of one document's tokens. ``ids`` is a view, so splitting is zero-copy."""

    doc_id: int | None
    ids: memoryview
    start: int
    length: int
    doc_tokens: int

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` tokens and the rest."""
        head_ids = self.ids[: length * ID_BYTES]
        tail_ids = self.ids[length * ID_BYTES :]
        tail = self._replace(
            ids=tail_ids, start=self.start + length, length=self.length - length
        )
        return self._replace(ids=head_ids, length=length), tail


PieceReader = Callable[[Iterator[pa.RecordBatch]], Iterator[Piece]]


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    tiers: Sequence[int] = TIERS,
    pool_tokens: int = POOL_TOKENS,
    *,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and pack the ids into materialised sequences.

    Every sequence fills its tier exactly, except for at most one, which is assigned the longest
    tier and needs padding. Documents are split only if they exceed the longest tier or none fits
    the space left in a sequence. A null or empty text yields just ``end_id``. Duplicate rows and
    rows with a null id are packed normally. Ties in length are broken by row order. Extra columns
    are ignored, and empty input produces empty output.

    Args:
        documents: DataFrame with ``doc_id`` and ``text``.
        tokenizer_file: A byte-level tokenizer in the JSON format of the ``tokenizers`` library.
        end_id: The end-of-document token id.
        tiers: The sequence lengths.
        pool_tokens: Number of tokens each task buffers before packing.
        keep_ids: Whether to keep the token ids. If false, the result is a compact packing plan.

    Returns:
        One row per piece: ``doc_id``, ``start`` in the document, ``length``, ``ids_crc32``,
        ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, ``tier`` and, if ``keep_ids``
        is set, ``ids`` as little-endian 32-bit integers.
    """
    require_columns(documents, ["doc_id", "text"], "The corpus")
    if min(tiers, default=0) < 1:
        raise ValueError("There must be at least one tier, and each must hold a token")
    tokenizer = BroadcastTokenizer(documents.sparkSession, tokenizer_file, ChunkEncoder)
    columns = [
        *_INTEGER_COLUMNS[:3],
        "ids_crc32",
        *_INTEGER_COLUMNS[3:],
        *(["ids"] if keep_ids else []),
    ]

    def pack(df: DataFrame, read: PieceReader, level: int) -> DataFrame:
        pack_fn = partial(_pack_partition, read, sorted(set(tiers)), pool_tokens, level)
        packed = df.mapInArrow(pack_fn, from_arrow_schema(_PACKED_SCHEMA))
        # A separate column lets the remainders' token ids be read without scanning all the others.
        extra_columns = {
            "ids_crc32": crc32("ids"),
            "loose_ids": when(~col("full"), col("ids")),
        }
        return materialise(
            packed.withColumns(extra_columns).select(*columns, "loose_ids")
        )

    pieces = pack(
        documents.select("doc_id", "text"),
        partial(_tokenize_batches, tokenizer, end_id),
        0,
    )
    completed_levels = []
    while (
        num_remainders := pieces.where("loose_ids IS NOT NULL AND offset = 0").count()
    ) > 1:
        completed_levels.append(pieces.where("loose_ids IS NULL"))
        pieces = pack(
            _group_remainders(pieces, num_remainders),
            _deserialise_pieces,
            len(completed_levels),
        )
    return union_all([*completed_levels, pieces]).select(*columns)


def balance_steps(
    pieces: DataFrame, num_devices: int = 8, tokens_per_device: int = 16_384
) -> DataFrame:
    """Assign each packed piece a training ``step`` within its tier and a ``device``.

    Each tier's sequences are sorted by attention cost, the sum of their pieces' squared lengths.
    Consecutive sequences form a step with ``tokens_per_device`` tokens on each device, and are
    assigned to devices in snake order. Only a tier's last step can be incomplete.

    The query plan reads ``pieces`` twice, so it should be materialised, as the output of
    :func:`pack_documents` is.
    """
    pieces = pieces.drop("step", "device")
    costs = aggregate_by(
        pieces, ["tier", "sequence_id"], cost=expr("sum(length * length)")
    )
    # There are only a few tiers, so skip measuring their sizes and rank each one in blocks.
    by_tier = GroupedFrame(("tier",), light=costs.limit(0), heavy=costs)
    ranked = by_tier.with_position([desc("cost"), "sequence_id"]).rows()
    slot_expr = f"(position - 1) % {2 * num_devices}"
    schedule = ranked.selectExpr(
        "sequence_id",
        f"(position - 1) DIV ({num_devices} * greatest(1, {tokens_per_device} DIV tier)) AS step",
        f"int(least({slot_expr}, {2 * num_devices - 1} - {slot_expr})) AS device",
    )
    scheduled = pieces.join(materialise_lookup(schedule), "sequence_id")
    return scheduled.select(*pieces.columns, "step", "device")


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Concatenate packed pieces into padded training sequences.

    Returns:
        One row per sequence: ``sequence_id``, ``tier``, ``step`` and ``device`` if present in the
        input, the piece ``lengths`` for the attention mask, and ``ids`` padded to the tier length.
    """
    keys = [
        name
        for name in ("sequence_id", "tier", "step", "device")
        if name in pieces.columns
    ]
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return aggregate_by(pieces, keys, pieces=sorted_pieces).select(
        *keys,
        col("pieces.length").alias("lengths"),
        rpad(ids, (col("tier") * ID_BYTES).cast("int"), padding).alias("ids"),
    )


class TieredPool:
    """A buffer of unpacked pieces, each queued in the smallest tier that fits it."""

    def __init__(self, tiers: Sequence[int]):
        self.tiers = tiers
        self.tokens = 0
        self._queues: dict[int, list[Piece]] = {tier: [] for tier in tiers}

    def route(self, piece: Piece) -> None:
        """Queue a piece, first splitting off full-length chunks if it exceeds the longest tier."""
        while piece.length > self.tiers[-1]:
            head, piece = piece.cut(self.tiers[-1])
            self.route(head)
        tier = next(tier for tier in self.tiers if piece.length <= tier)
        insort(self._queues[tier], piece, key=_get_length)
        self.tokens += piece.length

    def full_windows(self) -> Iterator[tuple[int, list[Piece]]]:
        """Yield full sequences, longest tier first, while enough tokens remain to fill one."""
        for tier in reversed(self.tiers):
            while self._queues[tier] and self.tokens >= tier:
                sequence, capacity = [], tier
                while capacity:
                    sequence.append(self._take(capacity))
                    capacity -= sequence[-1].length
                yield tier, sequence

    def remainder(self) -> list[Piece]:
        """Return the pieces left by :meth:`full_windows`, totalling less than the longest tier."""
        return [piece for queue in self._queues.values() for piece in queue]

    def _take(self, capacity: int) -> Piece:
        """Pop the longest piece that fits ``capacity``, or else a prefix of the shortest piece.

        The tail of a split piece becomes the new shortest, so one document can fill many gaps.
        """
        for queue in reversed(self._queues.values()):
            if num_fitting := bisect_right(queue, capacity, key=_get_length):
                self.tokens -= queue[num_fitting - 1].length
                return queue.pop(num_fitting - 1)
        shortest = next(queue for queue in self._queues.values() if queue).pop(0)
        self.tokens -= shortest.length
        head, tail = shortest.cut(capacity)
        self.route(tail)
        return head


def _tokenize_batches(
    tokenizer: BroadcastTokenizer, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Piece]:
    end_bytes = end_id.to_bytes(ID_BYTES, "little")
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for texts in iter_text_slices(batch["text"]):
            data, offsets = tokenizer.memo().apply(texts)
            for start, end in pairwise(offsets.tolist()):
                ids = memoryview(data[start:end] + end_bytes)
                length = (end - start) // ID_BYTES + 1
                yield Piece(next(doc_ids), ids, 0, length, length)


def _group_remainders(pieces: DataFrame, num_remainders: int) -> DataFrame:
    """Repartition incomplete sequences' pieces, about ``TEAM_REMAINDERS`` sequences per bucket."""
    bucket = hash_bucket("sequence_id", math.ceil(num_remainders / TEAM_REMAINDERS))
    return (
        pieces.where("loose_ids IS NOT NULL")
        .repartition(bucket)
        .sortWithinPartitions("sequence_id", "offset")
        .select("doc_id", "loose_ids", "start", "length", "doc_tokens")
    )


def _deserialise_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
    for batch in batches:
        for doc_id, ids, *other_fields in zip(*batch.to_pydict().values()):
            yield Piece(doc_id, memoryview(ids), *other_fields)


def _iter_packed_sequences(
    pieces: Iterator[Piece], tiers: Sequence[int], pool_tokens: int
) -> Iterator[tuple[int, list[Piece]]]:
    pool = TieredPool(tiers)
    for piece in pieces:
        pool.route(piece)
        if pool.tokens >= pool_tokens:
            yield from pool.full_windows()
    yield from pool.full_windows()
    if pool.tokens:
        yield tiers[-1], pool.remainder()


def _pack_partition(
    read: PieceReader,
    tiers: Sequence[int],
    pool_tokens: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_id = level << _LEVEL_SHIFT | TaskContext.get().partitionId() << _TASK_SHIFT

    def iter_rows() -> Iterator[tuple]:
        sequences = _iter_packed_sequences(read(batches), tiers, pool_tokens)
        for sequence_id, (tier, pieces) in enumerate(sequences, first_id):
            offset = 0
            is_full = sum(map(_get_length, pieces)) == tier
            for doc_id, ids, start, length, doc_tokens in pieces:
                yield doc_id, start, length, doc_tokens, sequence_id, offset, tier, bytes(
                    ids
                ), is_full
                offset += length

    for rows in batched(iter_rows(), _PIECES_PER_BATCH):
        yield pa.record_batch(
            [list(column) for column in zip(*rows)], schema=_PACKED_SCHEMA
        )
