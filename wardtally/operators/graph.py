"""Traverse graphs to any depth in O(log depth) iterations.

Each iteration is materialised to a scratch table, which keeps query plans short and limits
recomputation after an executor failure to one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from wardtally.operators.joins import aggregate_by, union_all
from wardtally.scratch import materialise, materialise_lookup

# Each jump appends a whole materialised path, so path length quadruples per iteration.
_JUMPS_PER_PASS = 3


def resolve_links(links: DataFrame) -> DataFrame:
    """Follow ``links``, which map each ``node`` to one ``target``, to a terminal value or a cycle.

    Returns ``node``, ``target``, ``hops`` and ``loops``. The resolved target is the first value
    with no outgoing link, and may be null. If the path enters a cycle instead, the target is the
    cycle's minimum node and ``hops`` is null.
    """
    paths = materialise_lookup(
        links.selectExpr(
            "node", "target", "1L AS hops", "node AS lowest", "'open' AS state"
        )
    )
    resolved = []
    while not (unresolved := paths.filter("state = 'open'")).isEmpty():
        next_paths = union_all([paths, *resolved]).toDF(
            *(f"onward_{name}" for name in paths.columns)
        )
        resolved.append(paths.filter("state <> 'open'"))
        for _ in range(_JUMPS_PER_PASS):
            unresolved = _jump_pointers(unresolved, next_paths)
        paths = materialise_lookup(unresolved)
    return union_all([paths, *resolved]).selectExpr(
        "node",
        "target",
        "IF(state = 'loop', NULL, hops) AS hops",
        "state = 'loop' AS loops",
    )


def _jump_pointers(paths: DataFrame, next_paths: DataFrame) -> DataFrame:
    """Extend each open path with the path that starts at its target.

    ``lowest`` is the minimum source node among a path's edges. If two consecutive paths share it,
    that node was visited twice, so it lies on a cycle and is the cycle's minimum.
    """
    join_condition = expr("target = onward_node AND state = 'open'")
    return paths.join(next_paths, join_condition, "left").selectExpr(
        "node",
        """CASE WHEN onward_node IS NULL THEN target
                WHEN onward_lowest = lowest THEN lowest
                ELSE onward_target END AS target""",
        "hops + coalesce(onward_hops, 0) AS hops",
        "least(lowest, onward_lowest) AS lowest",
        """CASE WHEN state <> 'open' THEN state
                WHEN onward_node IS NULL THEN 'ended'
                WHEN onward_lowest = lowest THEN 'loop'
                ELSE onward_state END AS state""",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of undirected edges ``(a, b)`` with its ``component``, a member's ID.

    Each iteration links every node to its minimum neighbour and contracts the resulting trees into
    the nodes of the next iteration (Boruvka's algorithm). This at least halves the node count.
    Nodes whose only edge is a self-loop are excluded.
    """
    edges = materialise(edges.filter("a <> b"))
    components = edges.selectExpr("a AS node", "a AS component").filter("false")
    mappings = []
    while not edges.isEmpty():
        neighbours = edges.selectExpr("stack(2, a, b, b, a) AS (node, target)")
        roots = resolve_links(
            aggregate_by(neighbours, ["node"], target=F.min("target"))
        )
        mappings.append(roots.selectExpr("node", "target AS component"))
        contracted = _map_to_components(
            _map_to_components(edges, "a", mappings[-1]), "b", mappings[-1]
        )
        edges = materialise(contracted.filter("a <> b").distinct())
    for mapping in reversed(mappings):
        components = _map_to_components(mapping, "component", components)
    return components


def _map_to_components(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmatched nodes unchanged."""
    lookup = components.toDF("_node", "_component")
    return (
        df.join(lookup, col(column) == col("_node"), "left")
        .withColumn(column, coalesce("_component", column))
        .drop("_node", "_component")
    )
