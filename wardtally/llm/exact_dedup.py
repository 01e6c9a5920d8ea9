"""Exact text deduplication using deterministic block ids, unaffected by hash collisions.

Texts are split into fixed-size blocks, which are sorted so that equal blocks get the same integer
id (the ``name`` column). Adjacent ids are paired and the pairs are assigned ids in the same way,
until one id represents the whole text. Two texts end with the same id at the same level if and only
if they are equal. Sort keys never exceed the block size, regardless of text length.
"""

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    when,
    xxhash64,
)

from wardtally.llm.rows import filter_kept_rows, row_key, text_or_empty
from wardtally.operators.columns import require_columns
from wardtally.operators.joins import aggregate_by, union_all
from wardtally.scratch import keeping_only_result, materialise, materialise_lookup

BLOCK_BYTES = 2048


def find_exact_duplicates(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Each group keeps the row with the most code points, breaking ties by smallest id (nulls last).
    Null, empty and blank texts form one group. Duplicate rows are all counted, but only one is
    kept. Invalid UTF-8 is compared byte for byte. Extra columns are ignored, and empty input
    produces empty output.

    Returns:
        One row per input row with ``doc_id``, ``keep_id`` (the id of the kept row), ``group_size``,
        ``kept``, and ``text_sha256`` of the text without whitespace, for comparison across corpora.
    """
    return _flag_duplicates(documents, block_bytes).drop("row")


def drop_exact_duplicates(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all their columns."""
    return filter_kept_rows(documents, _flag_duplicates(documents, block_bytes))


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace and return the text as binary."""
    # A regular expression would decode the text, making all malformed bytes compare equal.
    return reduce(replace, map(lit, string.whitespace), text).cast("binary")


@keeping_only_result
def _flag_duplicates(documents: DataFrame, block_bytes: int) -> DataFrame:
    require_columns(documents, ["doc_id", "text"], "The corpus")
    texts = documents.select(
        row_key(),
        length(text_or_empty()).alias("n_chars"),
        remove_whitespace(text_or_empty()).alias("content"),
    )
    texts_with_ids = materialise(
        texts.select("row", "n_chars", sha2("content", 256).alias("text_sha256"))
        .join(_assign_content_ids(texts, block_bytes), "row")
        .withColumn("serial", monotonically_increasing_id())
    )
    canonical_row = F.min(struct(-col("n_chars"), "row", "serial"))
    groups = aggregate_by(
        texts_with_ids, ["identity"], size=count("*"), keeper=canonical_row
    ).filter("size > 1")
    return texts_with_ids.join(
        materialise_lookup(groups), "identity", "left"
    ).selectExpr(
        "row.doc_id",
        "IF(size IS NULL, row.doc_id, keeper.row.doc_id) AS keep_id",
        "coalesce(size, 1) AS group_size",
        "size IS NULL OR serial = keeper.serial AS kept",
        "text_sha256",
        "row",
    )


def _assign_content_ids(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each distinct ``row`` a content ``identity``, a struct of ``level`` and ``name``."""
    # Bind the content to a lambda variable so it is copied once per row instead of once per block.
    block_expr = f"substring(whole, number * {block_bytes} + 1, {block_bytes})"
    split_expr = f"transform(sequence(0, width - 1), number -> {block_expr})"
    all_blocks_expr = f"flatten(transform(array(content), whole -> {split_expr}))"
    blocks = texts.selectExpr(
        "row",
        "content",
        f"int(greatest(1, ceil(length(content) / {block_bytes}))) AS width",
    ).selectExpr("row", "width", f"posexplode({all_blocks_expr}) AS (place, value)")
    results_by_level = []
    while True:
        block_ids = _assign_value_ids(blocks)
        identity = struct(lit(len(results_by_level)).alias("level"), "name").alias(
            "identity"
        )
        results_by_level.append(block_ids.filter("width = 1").select("row", identity))
        if (remaining := block_ids.filter("width > 1")).isEmpty():
            return union_all(results_by_level).distinct()
        blocks = _merge_adjacent_ids(remaining)


def _merge_adjacent_ids(block_ids: DataFrame) -> DataFrame:
    """Merge each pair of adjacent ids into a next-level value. An unpaired last id is used alone."""
    left, right = (
        F.max(when(col("place") % 2 == parity, col("name"))) for parity in (0, 1)
    )
    parent_keys = [
        "row",
        expr("(width + 1) DIV 2 AS width"),
        expr("place DIV 2 AS place"),
    ]
    return aggregate_by(
        block_ids, parent_keys, value=concat_ws(",", left, right).cast("binary")
    )


def _assign_value_ids(blocks: DataFrame) -> DataFrame:
    """Replace each ``value`` with an id (``name``) that is unique per distinct value.

    The fingerprint only co-locates equal values and keeps the range partition bounds small;
    equality is checked on the bytes. Skewed values are spread over as many tasks as needed. Such a
    value gets one id per batch it appears in, and those few ids are then merged.
    """
    sorted_blocks = (
        blocks.withColumn("fingerprint", xxhash64("value"))
        .repartitionByRange("fingerprint", xxhash64("row", "place"))
        .sortWithinPartitions("fingerprint", "value")
        .withColumn("name", monotonically_increasing_id())
    )
    block_ids = materialise(
        sorted_blocks.mapInArrow(_assign_run_ids, sorted_blocks.schema.toNullable())
    )
    ids_by_value = aggregate_by(
        block_ids.filter("value IS NOT NULL"), ["value"], names=collect_list("name")
    )
    id_mapping = ids_by_value.filter("size(names) > 1").selectExpr(
        "array_min(names) AS final", "names"
    )
    id_mapping = materialise_lookup(
        id_mapping.selectExpr("explode(names) AS name", "final")
    )
    return block_ids.join(id_mapping, "name", "left").selectExpr(
        "row", "width", "place", "coalesce(final, name) AS name"
    )


def _assign_run_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign each run of equal values the id of its first row.

    Only runs with the batch's first or last fingerprint can span batches. The value is kept on the
    first row of those runs and set to null on all other rows.
    """
    for batch in batches:
        values = batch["value"]
        fingerprints = batch["fingerprint"].to_numpy()
        value_changed = pc.not_equal(values[1:], values[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.concatenate([[True], value_changed])
        indices = np.arange(len(batch))
        is_boundary_start = is_run_start & np.isin(fingerprints, fingerprints[[0, -1]])
        columns = dict(zip(batch.schema.names, batch.columns))
        columns["name"] = batch["name"].take(
            np.maximum.accumulate(indices * is_run_start)
        )
        columns["value"] = values.take(pa.array(indices, mask=~is_boundary_start))
        yield pa.record_batch(columns)
