"""Exact top-k inner product search, implemented as a kNN join over Voronoi cells.

Adding one dimension projects all items onto the unit sphere, where a query's nearest neighbours
are the items with the highest inner product. Queries and items are assigned to the cell of their
nearest pivot. Per-cell statistics bound the distance from a cell's queries to their k-th
neighbour, which lets the triangle inequality prune items. Only the remaining candidates are
replicated to each group of query cells, and each group is processed in tiles of bounded size.

Based on Lu, Shen, Chen and Ooi, "Efficient processing of k nearest neighbor joins using MapReduce".
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    count,
    desc,
    expr,
    floor,
    transform,
    when,
)

from wardtally.llm.arrays import flatten_lists, lengths_to_offsets
from wardtally.llm.rows import bounded_sample, hash_bucket
from wardtally.operators.columns import require_columns
from wardtally.operators.joins import aggregate_by
from wardtally.operators.picking import keep_top_n_per_key
from wardtally.scratch import keeping_only_result, materialise

# Collected and broadcast data is at most quadratic in the number of pivots.
MAX_PIVOTS = 1024
CANDIDATES_PER_PIVOT = 8

TILE_QUERIES = 512
TILE_ITEMS = 16_384
_QUERIES_PER_MATMUL = 32

# Well above the rounding error of distances on the unit sphere. It can only add candidates.
_TOLERANCE = 1e-5
_NO_SCORE = np.iinfo(np.int64).min
_TILE_KEYS = ("group", "query_part", "item_part")
_SCORES_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantise(vector: Column | str, scale: int) -> Column:
    """Multiply each component by ``scale`` and round down. Non-finite components become null."""
    return transform(
        vector, lambda x: when(F.abs(x) < math.inf, floor(x.cast("double") * scale))
    )


@keeping_only_result
def top_inner_products(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Find each query's ``k`` items with the highest inner product, or all if there are fewer.

    Both inputs need ``vec_id`` and an integer ``vector``, and both may be of any size. A query
    never matches the item with its own id. Ties go to the smaller id. Rows with a null id, vector
    or component are dropped. Rows are deduplicated by id, keeping the vector that sorts first.
    Shorter vectors, including empty ones, are zero-padded. A score that overflows 64 bits raises
    an error. Extra columns are ignored.

    Returns:
        ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``. Empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _prepare_vectors(queries, "The queries")
    items = _prepare_vectors(items, "The items")
    if queries.isEmpty() or items.isEmpty():
        scores = items.sparkSession.createDataFrame([], _SCORES_SCHEMA)
    else:
        tiled_queries, tiled_items = build_tiles(queries, items, k)
        tiles = tiled_queries.groupBy(*_TILE_KEYS).cogroup(
            tiled_items.groupBy(*_TILE_KEYS)
        )
        scores = tiles.applyInArrow(
            lambda query_tile, item_tile: _find_tile_neighbours(
                query_tile, item_tile, k
            ),
            _SCORES_SCHEMA,
        )
    top_k = keep_top_n_per_key(scores, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.selectExpr("query_id", "int(position) AS rank", "vec_id", "score")


def build_tiles(
    queries: DataFrame, items: DataFrame, k: int
) -> tuple[DataFrame, DataFrame]:
    """Replicate queries and items to the tiles that need them.

    Groups with many queries or items are hash-bucketed by id, so no skewed cell overloads a task.
    """
    spark = items.sparkSession
    partitioner = _choose_pivots(queries, items)
    queries = _assign_cells(queries, partitioner, are_items=False)
    items = _assign_cells(items, partitioner, are_items=True)
    # Use k + 1 because a query's own row may be among the nearest.
    nearest_items = keep_top_n_per_key(
        items.select("cell", "distance"), ["cell"], ["distance"], k + 1
    ).toArrow()
    groups, routes = _plan_routes(
        partitioner,
        _collect_cell_stats(queries),
        _collect_cell_stats(items),
        nearest_items,
        k + 1,
    )

    def replicate_to_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.select(
            "group",
            hash_bucket("vec_id", f"{side}_parts").alias(f"{side}_part"),
            expr(f"explode(sequence(0, int({other_side}_parts) - 1))").alias(
                f"{other_side}_part"
            ),
            "vec_id",
            "vector",
        )

    grouped_queries = queries.join(broadcast(spark.createDataFrame(groups)), "cell")
    routed_items = items.join(broadcast(spark.createDataFrame(routes)), "cell")
    candidate_items = routed_items.filter("distance >= least_distance")
    return replicate_to_tiles(grouped_queries, "query", "item"), replicate_to_tiles(
        candidate_items, "item", "query"
    )


@dataclass(frozen=True)
class SphericalPartitioner:
    """Projects vectors onto the unit sphere and holds the pivots of its Voronoi cells."""

    dimensions: int
    longest_item: float
    pivots: np.ndarray | None = None

    def place(self, vectors: pa.Array | pa.ChunkedArray, are_items: bool) -> np.ndarray:
        """Project vectors onto the unit sphere using one extra dimension.

        Items are divided by the largest item norm, and the extra coordinate brings them to unit
        length. Queries are normalised, and their extra coordinate is zero.
        """
        points = _to_matrix(vectors, self.dimensions + 1).astype(float)
        if not are_items:
            return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)
        points /= self.longest_item
        points[:, -1] = np.sqrt(np.maximum(1 - np.square(points).sum(axis=1), 0))
        return points

    def to_pivots(self, points: np.ndarray) -> np.ndarray:
        """Return the Euclidean distance from each point to each pivot."""
        squared_distances = (
            np.square(points).sum(axis=1, keepdims=True)
            + 1
            - 2 * points @ self.pivots.T
        )
        return np.sqrt(np.maximum(squared_distances, 0))


def _choose_pivots(queries: DataFrame, items: DataFrame) -> SphericalPartitioner:
    """Fit a partitioner, choosing pivots by farthest-first traversal of a bounded item sample."""
    norm_expr = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
    num_items, max_norm = items.selectExpr("count(*)", f"max({norm_expr})").first()
    dimensions = queries.union(items).selectExpr("max(size(vector))").first()[0]
    partitioner = SphericalPartitioner(dimensions, max_norm or 1.0)

    num_pivots = min(MAX_PIVOTS, math.isqrt(num_items))
    sample = bounded_sample(
        items, "vec_id", CANDIDATES_PER_PIVOT * num_pivots
    ).toArrow()
    candidates = partitioner.place(sample["vector"], are_items=True)
    pivot_indices = [0]
    min_distances = np.full(len(candidates), np.inf)
    while len(pivot_indices) < num_pivots:
        min_distances = np.minimum(
            min_distances,
            np.linalg.norm(candidates - candidates[pivot_indices[-1]], axis=1),
        )
        pivot_indices.append(min_distances.argmax())
    return replace(partitioner, pivots=candidates[pivot_indices])


def _assign_cells(
    df: DataFrame, partitioner: SphericalPartitioner, are_items: bool
) -> DataFrame:
    """Add each row's ``cell`` and ``distance`` to that cell's pivot, and materialise the result."""

    @arrow_udf("cell bigint, distance double")
    def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
        distances = partitioner.to_pivots(partitioner.place(vectors, are_items))
        nearest = [distances.argmin(axis=1), distances.min(axis=1)]
        return pa.StructArray.from_arrays(nearest, ["cell", "distance"])

    assigned = df.withColumn("place", find_nearest_pivot("vector"))
    return materialise(assigned.select("vec_id", "vector", "place.*"))


def _prepare_vectors(df: DataFrame, input_name: str) -> DataFrame:
    require_columns(df, ["vec_id", "vector"], input_name)
    typed = df.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
    )
    non_null = typed.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return materialise(aggregate_by(non_null, ["vec_id"], vector=F.min("vector")))


def _collect_cell_stats(df: DataFrame) -> list[np.ndarray]:
    """Collect the ids, row counts and radii of the non-empty cells."""
    stats = aggregate_by(
        df, ["cell"], size=count("*"), radius=F.max("distance")
    ).toArrow()
    return [column.to_numpy() for column in stats.sort_by("cell").columns]


def _plan_routes(
    partitioner: SphericalPartitioner,
    query_stats: list[np.ndarray],
    item_stats: list[np.ndarray],
    nearest_items: pa.Table,
    k: int,
) -> tuple[pa.Table, pa.Table]:
    """Return each query cell's group, and the pruning threshold per group and item cell."""
    (query_cells, query_counts, query_radii), (item_cells, item_counts, item_radii) = (
        query_stats,
        item_stats,
    )
    pivot_distances = partitioner.to_pivots(partitioner.pivots[query_cells])

    # The items nearest their own pivots bound the k-th neighbour distance of every query in a cell.
    upper_bounds = (
        pivot_distances[:, nearest_items["cell"].to_numpy()]
        + nearest_items["distance"].to_numpy()
    )
    kth_bound = (
        np.partition(upper_bounds, k - 1, axis=1)[:, k - 1]
        if len(nearest_items) >= k
        else np.inf
    )
    search_radii = query_radii + kth_bound + _TOLERANCE
    # An item closer than this to its own pivot is outside the search radius for the whole cell.
    thresholds = pivot_distances[:, item_cells] - (query_radii + search_radii)[:, None]

    tour = _nearest_neighbour_tour(pivot_distances[:, query_cells])
    _, group_starts, cell_groups = np.unique(
        lengths_to_offsets(query_counts[tour])[:-1] // TILE_QUERIES,
        return_index=True,
        return_inverse=True,
    )
    thresholds = np.minimum.reduceat(thresholds[tour], group_starts)
    has_candidates = thresholds <= item_radii
    query_parts = np.maximum(
        1, np.add.reduceat(query_counts[tour], group_starts) // TILE_QUERIES
    )
    item_parts = 1 + has_candidates @ item_counts // TILE_ITEMS

    def build_lookup(
        cells: np.ndarray, group_ids: np.ndarray, **extra_columns: np.ndarray
    ) -> pa.Table:
        part_counts = {
            "query_parts": query_parts[group_ids],
            "item_parts": item_parts[group_ids],
        }
        return pa.table(
            {"cell": cells, "group": group_ids, **part_counts, **extra_columns}
        )

    target_groups, cell_indices = has_candidates.nonzero()
    routes = build_lookup(
        item_cells[cell_indices],
        target_groups,
        least_distance=thresholds[has_candidates],
    )
    return build_lookup(query_cells[tour], cell_groups), routes


def _nearest_neighbour_tour(distances: np.ndarray) -> list[int]:
    """Order cells greedily so that consecutive cells are close and share most candidate items."""
    tour, distances = [0], distances.copy()
    while len(tour) < len(distances):
        distances[:, tour[-1]] = np.inf
        tour.append(distances[tour[-1]].argmin())
    return tour


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    components, lengths = flatten_lists(vectors)
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components
    return matrix


def _find_tile_neighbours(queries: pa.Table, items: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` items for each query within a tile."""
    items = items.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    item_ids = items["vec_id"].to_numpy()
    item_matrix = _to_matrix(items["vector"]).T
    query_matrix = _to_matrix(queries["vector"], len(item_matrix))[
        :, : len(item_matrix)
    ]
    item_floats = item_matrix.astype(float)
    max_magnitudes = np.abs(item_floats).max(axis=1, initial=0)

    results = [np.zeros((3, 0), np.int64)]
    for start in range(0, len(query_matrix) if len(items) else 0, _QUERIES_PER_MATMUL):
        batch = slice(start, start + _QUERIES_PER_MATMUL)
        scores = query_matrix[batch] @ item_floats
        # Float matmul is fast, and exact as long as every partial sum fits in 53 bits.
        if (np.abs(query_matrix[batch].astype(float)) @ max_magnitudes).max() < 2**52:
            scores = scores.astype(np.int64)
        elif (np.abs(scores) < 2.0**63)[query_ids[batch, None] != item_ids].all():
            scores = query_matrix[batch] @ item_matrix
        else:
            raise OverflowError("An inner product does not fit in 64 bits")
        scores[query_ids[batch, None] == item_ids] = _NO_SCORE
        rows, columns = _top_k_indices(scores, min(k, len(items)))
        results.append(
            np.stack([query_ids[batch][rows], item_ids[columns], scores[rows, columns]])
        )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of each row's top ``k`` scores. Ties go to the lower column."""
    kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
    flat_indices = np.flatnonzero(scores >= np.maximum(kth_score, _NO_SCORE + 1))
    rows, columns = np.divmod(flat_indices, scores.shape[1])
    sort_order = np.lexsort((-scores[rows, columns], rows))
    top_k = sort_order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[top_k], columns[top_k]
