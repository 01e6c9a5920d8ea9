"""Look up a batch's episodes, or other keys, in a table that is much larger than the batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wardtally.scratch import materialise_lookup

# Episode IDs are only unique within a service.
EPISODE_KEYS = ["service", "episode_id"]

_NUM_ID_RANGES = 64


def of_same_episodes(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the stored rows whose episode also occurs in ``batch``."""
    return filter_by_batch_keys(stored, batch, EPISODE_KEYS)


def filter_by_batch_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose ``keys`` occur in ``batch``. The last key must be an integer ID.

    IDs tend to increase over time, so filtering on a few narrow ranges that cover the batch's IDs
    enables data skipping. An outlying old ID adds a range without widening the others. Correctness
    does not depend on ID order.
    """
    batch_keys = materialise_lookup(batch.select(*keys).dropna().distinct())
    id_col = keys[-1]
    bounds = F.min(id_col), F.max(id_col)
    low, high = batch_keys.agg(*bounds).first()
    width = 1 if low is None else 1 + (high - low) // _NUM_ID_RANGES
    ranges = batch_keys.groupBy(expr(f"{id_col} DIV {width}")).agg(*bounds).collect()
    range_filter = " OR ".join(
        f"{id_col} BETWEEN {start}L AND {end}L" for _, start, end in ranges
    )
    return stored.filter(range_filter or "false").join(batch_keys, list(keys), "semi")
