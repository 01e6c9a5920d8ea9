"""Exact Jaccard similarity self-join of documents on word shingles.

Sets are compared in *tiles* of bounded size, first by bitmap signature and then exactly. A tile
holds sets from two adjacent size bands, since sets that differ more in size cannot be similar.

Tiling entire size bands would be quadratic in the corpus size, so prefix filtering restricts tiles
to *cohorts*: groups of sets that share a rare shingle, as any two similar sets must.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    flatten,
    floor,
    lit,
    log,
    sort_array,
    struct,
    xxhash64,
)

from wardtally.llm.bitmap_tiles import LINKS_SCHEMA, link_tiles
from wardtally.llm.components import find_components
from wardtally.llm.rows import hash_bucket, filter_kept_rows
from wardtally.llm.shingles import find_linkable_sets, assign_set_ids
from wardtally.operators.columns import require_columns
from wardtally.operators.joins import aggregate_by, union_all
from wardtally.operators.picking import keep_last
from wardtally.scratch import keeping_only_result, materialise, materialise_lookup
from wardtally.session import get_shuffle_partitions

SHINGLE_WORDS = 5
MIN_PERCENT = 80

# Each side of a tile holds about SIDE_SETS sets. Every side is replicated to all the others, so
# beyond SIDES_FOR_SPREAD sides they grow in size rather than number, up to the two MAX limits.
SIDE_SETS, SIDES_FOR_SPREAD = 128, 16
MAX_SIDE_SETS, MAX_SIDE_SHINGLES = 512, 1 << 16

_BAND_KEYS = ["cohort", "band"]

# The sides in the same band that a side is paired with to form tiles. Settled sides come last.
_ALL_SIDES_EXPR = "sequence(0, sides - 1)"
_ADJACENT_SIDES_EXPR = "sequence(greatest(side - 1, 0), least(side + 1, sides - 1))"
_UNSETTLED_PAIRS_EXPR = "sequence(0, IF(side < open_sides, sides, open_sides) - 1)"


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    *,
    count_links: bool = False,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Text is split on ASCII whitespace, with A to Z lower-cased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null, empty and blank texts have no shingles
    and are never linked. Duplicate rows and rows with null ids are linked like any others. Extra
    columns are ignored, and empty input produces empty output.

    Documents that differ only in shingles unique to them are compared as one. Other large clusters
    are first connected through a chain of tiles, and only the sets left unconnected are then
    compared with all the rest. ``count_links`` disables that optimisation, since it needs every
    link in the cluster. In both modes, each tile emits only a spanning forest.

    Returns:
        One row per input row with ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
        in its connected component, including its own. ``count_links`` adds ``n_links``, the number
        of rows it is directly linked to.
    """
    joined = _run_similarity_join(
        documents, shingle_words, min_percent, every_link=count_links
    )
    columns = ["row.doc_id", "n_shingles", "first.doc_id AS component_id"]
    return joined.selectExpr(*columns, *(["n_links"] if count_links else []))


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Keep the full row with the smallest id in each :func:`find_near_duplicates` component."""
    components = _run_similarity_join(
        documents, shingle_words, min_percent, every_link=False
    )
    return filter_kept_rows(
        documents, components.selectExpr("row", "row = first AS kept")
    )


@keeping_only_result
def _run_similarity_join(
    documents: DataFrame, shingle_words: int, min_percent: int, *, every_link: bool
) -> DataFrame:
    require_columns(documents, ["doc_id", "text"], "The corpus")
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "A shingle needs a word, and the similarity must be 1 to 100 percent"
        )
    doc_set_ids = materialise(assign_set_ids(documents, shingle_words))
    sets = materialise(
        find_linkable_sets(documents, doc_set_ids, shingle_words, min_percent)
    )
    set_counts = aggregate_by(
        doc_set_ids, ["set_id", "n_shingles"], own=F.min("row"), copies=count("*")
    )
    linked_profiles = _link_profiles(sets, min_percent, every_link)
    set_links = sets.select("set_id", "profile").join(linked_profiles, "profile")
    set_components = materialise(
        set_counts.join(set_links, "set_id", "left")
        .withColumn("component", coalesce("component", "set_id"))
        .withColumn(
            "n_links", expr("coalesce(within, copies) - 1 + coalesce(beyond, 0)")
        )
        .filter("n_links > 0 AND n_shingles > 0")
    )
    canonical_rows = materialise_lookup(
        aggregate_by(set_components, ["component"], first=F.min("own"))
    )
    linked_sets = set_components.join(canonical_rows, "component").select(
        "set_id", "first", "n_links"
    )
    return doc_set_ids.join(
        materialise_lookup(linked_sets), "set_id", "left"
    ).selectExpr(
        "row",
        "n_shingles",
        "coalesce(first, row) AS first",
        "coalesce(n_links, 0) AS n_links",
    )


def _link_profiles(sets: DataFrame, min_percent: int, every_link: bool) -> DataFrame:
    """Compare one set per profile, so pages from the same template are processed only once.

    Returns:
        One row per linked ``profile`` with its ``component``, ``within`` (its document count, if
        those documents are similar to each other) and ``beyond`` (the number of similar documents
        found in other profiles).
    """
    first_aggs = {name: first(name) for name in ("size", "shared", "prefix")}
    profiles = materialise(
        aggregate_by(sets, ["profile"], copies=F.sum("copies"), **first_aggs)
    )
    assignments = _assign_sides(
        materialise(_assign_size_bands(_assign_cohorts(profiles), min_percent))
    )

    def find_links(side_assignments: DataFrame, paired_sides_expr: str) -> DataFrame:
        tiles = _build_tiles(profiles, side_assignments, paired_sides_expr)
        return materialise(
            tiles.mapInArrow(partial(link_tiles, min_percent), LINKS_SCHEMA)
        )

    links = find_links(
        assignments, _ALL_SIDES_EXPR if every_link else _ADJACENT_SIDES_EXPR
    )
    if (
        not every_link
        and not (large_bands := assignments.filter("sides > 2")).isEmpty()
    ):
        reassigned = _assign_sides(
            materialise(
                _mark_largest_components(large_bands, _find_profile_components(links))
            )
        )
        links = links.union(find_links(reassigned, _UNSETTLED_PAIRS_EXPR))

    self_similar = profiles.filter(
        f"100L * size(shared) >= {min_percent} * (2 * size - size(shared))"
    )
    return materialise_lookup(
        aggregate_by(
            union_all(
                [
                    links,
                    _find_profile_components(links),
                    self_similar.select("profile", "copies"),
                ]
            ),
            ["profile"],
            component=coalesce(F.max("component"), "profile"),
            within=F.max("copies"),
            beyond=F.sum("n_links"),
        )
    )


def _find_profile_components(links: DataFrame) -> DataFrame:
    edges = links.selectExpr("profile AS a", "root AS b").filter("a <> b")
    return find_components(edges).toDF("profile", "component")


def _assign_cohorts(sets: DataFrame) -> DataFrame:
    """Return one row per set and ``cohort``, with the set's ``size`` and ``earlier`` cohorts.

    Sets that share a prefix shingle join the cohort keyed by their smallest profile hash. Near
    duplicates share hundreds of these shingles but end up in only a few cohorts.
    """
    postings = sets.select("profile", "size", explode("prefix").alias("shingle"))
    shingle_cohorts = aggregate_by(
        postings, ["shingle"], cohort=F.min(xxhash64("profile")), sets=count("*")
    )
    shingle_cohorts = materialise_lookup(
        shingle_cohorts.filter("sets > 1").drop("sets")
    )
    cohorts = sort_array(collect_set("cohort"))
    return (
        aggregate_by(
            postings.join(shingle_cohorts, "shingle"),
            ["profile", "size"],
            cohorts=cohorts,
        )
        .selectExpr("*", "posexplode(cohorts) AS (place, cohort)")
        .selectExpr("profile", "size", "cohort", "slice(cohorts, 1, place) AS earlier")
    )


def _assign_size_bands(assignments: DataFrame, min_percent: int) -> DataFrame:
    """Assign each set to its own size band (``at_home``) and the band below, in every cohort."""
    # The margin stops rounding errors from putting sets right at the threshold two bands apart.
    home_band = floor(log(100 / min_percent * 1.001, "size"))
    banded = assignments.withColumn("band", explode(array(home_band, home_band - 1)))
    return banded.withColumns(
        {"at_home": col("band") == home_band, "settled": lit(False)}
    )


def _mark_largest_components(
    assignments: DataFrame, components: DataFrame
) -> DataFrame:
    """Mark each band's largest component as ``settled``, so pairs within it can be skipped."""
    assignments = materialise(assignments.join(components, "profile", "left"))
    sizes = aggregate_by(
        assignments.dropna(subset="component"),
        [*_BAND_KEYS, "component"],
        sets=count("*"),
    )
    largest = keep_last(sizes, _BAND_KEYS, ["sets"]).select(
        *_BAND_KEYS, col("component").alias("largest")
    )
    joined = assignments.drop("sides", "open_sides").join(
        materialise_lookup(largest), _BAND_KEYS, "left"
    )
    return joined.withColumn("settled", expr("(component = largest) IS TRUE"))


def _assign_sides(assignments: DataFrame) -> DataFrame:
    """Hash materialised assignments into their band's ``sides``, keeping settled sets separate."""

    def build_num_sides_expr(condition: str) -> str:
        target_sides = f"least(count_if({condition}) / {SIDE_SETS}, {SIDES_FOR_SPREAD})"
        load_fraction = (
            f"greatest(1 / {MAX_SIDE_SETS}, least(size / {MAX_SIDE_SHINGLES}, 1))"
        )
        return f"int(ceil(greatest({target_sides}, sum({load_fraction}) FILTER (WHERE {condition}))))"

    bands = aggregate_by(
        assignments,
        _BAND_KEYS,
        open_sides=expr(build_num_sides_expr("NOT settled")),
        sides=expr(
            f"{build_num_sides_expr('NOT settled')} + {build_num_sides_expr('settled')}"
        ),
        has_pairs=bool_or("at_home") & (count("*") > 1),
    )
    active_bands = materialise_lookup(
        bands.filter("has_pairs AND open_sides > 0").drop("has_pairs")
    )
    offset = expr("IF(settled, open_sides, 0)")
    num_buckets = expr("IF(settled, sides - open_sides, open_sides)")
    return assignments.join(active_bands, _BAND_KEYS).withColumn(
        "side", offset + hash_bucket("profile", num_buckets)
    )


def _build_tiles(
    profiles: DataFrame, assignments: DataFrame, paired_sides_expr: str
) -> DataFrame:
    """Return one row per tile, with the ``members`` of its one or two sides."""
    # Force a sort-merge join: near duplicates compress so well that file size understates the
    # memory a broadcast would need.
    assigned_profiles = assignments.drop("size").join(
        profiles.drop("prefix").hint("merge"), "profile"
    )
    member = struct("profile", "copies", "size", "shared", "earlier", "at_home", "side")
    side_keys = [*_BAND_KEYS, "sides", "open_sides", "side"]
    tile_keys = [*_BAND_KEYS, "low", "high"]
    return (
        aggregate_by(assigned_profiles, side_keys, members=collect_list(member))
        .selectExpr("*", f"explode({paired_sides_expr}) AS other")
        .selectExpr(
            *_BAND_KEYS,
            "least(side, other) AS low",
            "greatest(side, other) AS high",
            "members",
        )
        .repartition(get_shuffle_partitions(profiles.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .agg(flatten(collect_list("members")).alias("members"))
        .selectExpr("members", "low = high AS one_sided")
    )
