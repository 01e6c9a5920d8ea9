"""Connected components of the near-duplicate graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardtally.operators.graph import connected_components
from wardtally.operators.groups import DEFAULT_MAX_GROUP_ROWS, MAX_GROUP_ROWS_SETTING


def find_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by one of the component's nodes.

    The ``(a, b)`` edges should be materialised, as they are counted first. They are processed in a
    single task if they fit, and by distributed contraction otherwise. Both paths produce the same
    components.
    """
    max_rows = int(
        edges.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )
    if edges.count() > max_rows:
        return connected_components(edges)
    return edges.coalesce(1).mapInArrow(
        _find_local_components, edges.toDF("node", "component").schema
    )


def find_component_roots(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node reachable from each 0-based node via the ``(left, right)`` edges."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edges := list(batches):
        endpoints = pa.concat_arrays(
            [batch[col] for col in "ab" for batch in edges]
        ).dictionary_encode()
        nodes = endpoints.dictionary
        roots = find_component_roots(
            *np.split(endpoints.indices.to_numpy(), 2), len(nodes)
        )
        yield pa.record_batch({"node": nodes, "component": nodes.take(roots)})
