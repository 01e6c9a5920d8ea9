"""Mix sources to target weights using Poisson resampling.

A source's sampling *rate* is the mean number of copies per document needed to reach its target
share. Each document's copy count is drawn from a Poisson distribution with that mean, by
evaluating the inverse CDF at a hash of the document. Documents are sampled independently, so no
source has to be collected or ranked, and task retries are deterministic.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnull,
    length,
    lit,
    map_from_arrays,
    struct,
    try_element_at,
    when,
)

from wardtally.llm.rows import row_key, text_or_empty, hash_uniform
from wardtally.operators.columns import require_columns
from wardtally.operators.joins import join_null_safe, aggregate_by
from wardtally.scratch import materialise, materialise_lookup
from wardtally.session import get_shuffle_partitions

SIZE_EXPONENT = 0.5

# Spark never splits the partitions of a global shuffle, so scale their count with the output size.
PARTITION_CHARS = 512 << 20


def compute_sampling_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    size_exponent: float = SIZE_EXPONENT,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the sampling rate each source needs to reach its target weight in the mix.

    A source's size is its character count plus one terminator per document, so null and empty
    texts also count. A null source is treated as its own source.

    Args:
        documents: DataFrame with ``source`` and ``text``.
        weights: Relative target weight per source. Unlisted sources get zero weight, and the
            weight of a source with no documents is redistributed among the others.
        size_exponent: If ``weights`` is omitted, each source is weighted by its size to this
            power: 1 preserves the original proportions, and 0 weights sources equally.
        epochs: The size of the mix, as a multiple of the corpus size.

    Returns:
        One row per ``source``, with its ``size``, target ``share`` and ``rate``.
    """
    require_columns(documents, ["source", "text"], "The corpus")
    if not all(0 <= value < math.inf for value in [epochs, *(weights or {}).values()]):
        raise ValueError("Weights and epochs must be finite and not negative")
    weight = (
        F.pow("size", size_exponent)
        if weights is None
        else _lookup_source_weight(weights)
    )
    sizes = aggregate_by(documents, ["source"], size=F.sum(length(text_or_empty()) + 1))
    sizes = materialise(sizes.withColumn("weight", weight))
    total_size, total_weight = sizes.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = share * float(epochs * (total_size or 0)) / col("size")
    return sizes.select("source", "size", share.alias("share"), rate.alias("rate"))


def replicate(
    documents: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    partition_chars: int = PARTITION_CHARS,
) -> DataFrame:
    """Resample each document at its source's Poisson rate, and shuffle all copies.

    The random draw depends only on the seed, ``doc_id`` and ``text``, so duplicate rows get the
    same draw, and rows with a null id are sampled by their text. Sources missing from ``rates``
    are dropped. Extra columns are preserved regardless of name, and empty input produces empty
    output.

    Args:
        documents: DataFrame with ``doc_id``, ``source`` and ``text``.
        rates: ``source``, ``size`` and ``rate``, as returned by :func:`compute_sampling_rates`.
        seed: Random seed for the copy counts and output order.
        partition_chars: Approximate maximum number of characters each task has to sort.

    Returns:
        One row per copy: the full input row as the struct ``document``, a 1-based ``copy`` number,
        and ``shuffle_key``. Rows are sorted by that key, within and across partitions.
    """
    require_columns(documents, ["doc_id", "source", "text"], "The corpus")
    require_columns(rates, ["source", "size", "rate"], "The rates")
    cdf_udf = arrow_udf(_build_poisson_cdfs, "least bigint, cumulative array<double>")
    cdf_tables = rates.select(
        "source", cdf_udf(col("rate").cast("double")).alias("table")
    )
    with_draws = documents.select(
        "source",
        hash_uniform(lit(seed), row_key()).alias("draw"),
        struct("*").alias("document"),
    )
    copy_count_expr = (
        "table.least + size(filter(table.cumulative, reached -> reached <= draw))"
    )
    copies = (
        join_null_safe(with_draws, materialise_lookup(cdf_tables), ["source"])
        .selectExpr(
            "document", "draw", f"explode(sequence(0, {copy_count_expr})) AS copy"
        )
        .filter("copy > 0")
        .select("document", "copy", hash_uniform("draw", "copy").alias("shuffle_key"))
    )
    mix_size = rates.selectExpr("sum(size * rate)").first()[0] or 0
    num_partitions = max(
        get_shuffle_partitions(rates.sparkSession),
        math.ceil(mix_size / partition_chars),
    )
    # The keys are uniform, so equal-width ranges give balanced partitions without a sampling pass.
    partitioned = copies.repartitionById(
        num_partitions, (col("shuffle_key") * num_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("shuffle_key")


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return the shuffled mix with the same columns as ``documents``. Copies keep their ``doc_id``.

    See :func:`compute_sampling_rates` and :func:`replicate`.
    """
    rates = compute_sampling_rates(documents, weights, epochs=epochs)
    return replicate(documents, rates, seed).select("document.*")


def build_poisson_cdf(rate: float) -> tuple[int, np.ndarray]:
    """Return a truncated Poisson CDF as its minimum count and cumulative probabilities from there.

    The probability of counts outside the table is below the resolution of a 53-bit random draw.
    """
    if not rate:
        return 0, np.ones(1)
    half_width = 9 * math.sqrt(rate) + 16
    min_count = max(0, math.floor(rate - half_width))
    pmf_ratios = rate / np.arange(min_count + 1, math.ceil(rate + half_width))
    log_weights = np.concatenate([[0], np.cumsum(np.log(pmf_ratios))])
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return min_count, cumulative / cumulative[-1]


def _build_poisson_cdfs(rates: pa.Array) -> pa.Array:
    arrow_type = pa.struct({"least": pa.int64(), "cumulative": pa.list_(pa.float64())})
    return pa.array([build_poisson_cdf(rate) for rate in rates.to_pylist()], arrow_type)


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = map_from_arrays(
        lit(list(named_weights)), lit(list(named_weights.values()))
    )
    source_weight = try_element_at(weight_map.cast("map<string, double>"), "source")
    null_source_weight = when(isnull("source"), float(weights.get(None, 0)))
    return coalesce(source_weight, null_source_weight, lit(0.0))
