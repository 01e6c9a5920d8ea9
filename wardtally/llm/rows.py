"""Helpers for row keys, row filtering and deterministic bounded sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    count,
    isnull,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from wardtally.operators.joins import aggregate_by
from wardtally.scratch import materialise_lookup


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(column, lit(""))


def row_key() -> Column:
    """Build ``row``, a non-null key that sorts by ``doc_id`` with null ids last.

    The key distinguishes different texts that share an id. Rows with the same id and text are
    duplicates.
    """
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("variant")
    ).alias("row")


def filter_kept_rows(documents: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the documents flagged as kept, with all columns, deduplicated by row key.

    ``keep_flags`` has a :func:`row_key` and ``kept`` for every row. Only keys with rows to drop are
    joined, so the texts are not shuffled as long as those keys are few enough to broadcast.
    """
    keyed = documents.select(row_key(), struct("*").alias("document"))
    flags_by_key = aggregate_by(
        keep_flags, ["row"], kept=bool_or("kept"), repeats=count("*") > 1
    )
    affected_keys = materialise_lookup(flags_by_key.filter("repeats OR NOT kept"))
    retained = keyed.join(affected_keys, "row", "left_anti")
    if not (duplicate_keys := affected_keys.filter("kept")).isEmpty():
        retained = retained.union(
            keyed.join(duplicate_keys, "row", "left_semi").dropDuplicates(["row"])
        )
    return retained.select("document.*")


def hash_uniform(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def hash_bucket(column: Column | str, n_buckets: Column | str | int) -> Column:
    """Hash values uniformly into ``n_buckets`` buckets, numbered from 0."""
    return pmod(xxhash64(column), n_buckets).cast("int")


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows deterministically, by a hash of ``key``."""
    # Pre-filter so that each task does not send ``limit`` rows of its own to the final top-k merge.
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(hash_uniform(key) < fraction)
        .orderBy(hash_uniform(key), key)
        .limit(limit)
    )
