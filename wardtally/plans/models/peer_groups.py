"""Cluster facilities with a similar diagnosis mix into peer groups using k-means.

MLlib's k-means is initialised with the care level centroids. Iterations never increase the cost, so
the result is never worse than grouping by care level, and it is deterministic for the same data.
The RDD-based API is used because it is the only one that accepts initial centroids.
"""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.mllib.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    desc,
    expr,
    lit,
    sequence,
    struct,
    transform,
)

from wardtally.functions.vectors import array_literal, subtract_vectors, length
from wardtally.operators.catalog import number_categories
from wardtally.operators.frequency import count_encounters
from wardtally.operators.joins import aggregate_by
from wardtally.scratch import materialise
from wardtally.sources.catalog import read_catalog_entries
from wardtally.sources.encounters import read_categorised
from wardtally.sources.tables import read_table

Centroid = list[float]

# Profiles or centroids closer than this are treated as equal, to allow for floating-point error.
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 1000


def facility_mix_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 5
) -> DataFrame:
    """Cluster facilities into comparable peer groups by their category shares.

    ``distance`` is the distance from a facility's share vector to its cluster centroid.
    """
    profiles = _build_facility_profiles(spark, data_dir)
    care_level_centroids = _compute_centroids(
        profiles.withColumn("cluster", col("care_level"))
    )
    centroids = _fit_kmeans(profiles, care_level_centroids[:clusters], clusters)
    return _assign_clusters(profiles, centroids).select(
        "facility_id", "encounters", "cluster", "distance"
    )


def _build_facility_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each facility's array of encounter shares per category, ordered by category index."""
    facilities = read_table(
        spark, data_dir, "facilities", ["facility_id", "care_level"]
    )
    encounters = read_categorised(spark, data_dir, "facility_id")
    category_index = number_categories(read_catalog_entries(spark, data_dir))
    category_counts = count_encounters(encounters, "facility_id", "category").join(
        category_index, "category"
    )
    facility_counts = aggregate_by(
        category_counts.join(facilities, "facility_id"),
        ["facility_id", "care_level"],
        by_category=expr("map_from_entries(collect_list(struct(number, encounters)))"),
        encounters=F.sum("encounters"),
    )
    shares = transform(
        sequence(lit(1), lit(category_index.count())),
        lambda index: coalesce(col("by_category")[index], lit(0)) / col("encounters"),
    )
    return materialise(
        facility_counts.withColumn("profile", shares).drop("by_category")
    )


def _fit_kmeans(
    profiles: DataFrame, centroids: list[Centroid], clusters: int
) -> list[Centroid]:
    """Run k-means from ``centroids``, adding any missing ones by farthest-point initialisation.

    Refits only if a cluster ends up empty.
    """
    points = profiles.select("profile").rdd.map(lambda row: row.profile)
    while centroids:
        while len(centroids) < clusters and (
            farthest := _find_farthest_profile(_assign_clusters(profiles, centroids))
        ):
            centroids = [*centroids, farthest]
        initial_model = KMeansModel(centroids)
        model = KMeans.train(
            points,
            initial_model.k,
            _MAX_ITERATIONS,
            epsilon=_TOLERANCE,
            initialModel=initial_model,
        )
        centroids = _compute_centroids(
            _assign_clusters(
                profiles, [centroid.tolist() for centroid in model.clusterCenters]
            )
        )
        if len(centroids) == initial_model.k:
            break
    return centroids


def _assign_clusters(profiles: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Add the nearest centroid's index as ``cluster``, and the ``distance`` to it."""
    distances = transform(
        array_literal(centroids, "array<array<double>>"),
        lambda centroid, index: struct(
            length(subtract_vectors("profile", centroid)).alias("distance"),
            index.alias("cluster"),
        ),
    )
    return profiles.withColumn("nearest", array_min(distances)).select("*", "nearest.*")


def _compute_centroids(assignments: DataFrame) -> list[Centroid]:
    mean = vector_to_array(Summarizer.mean(array_to_vector("profile")))
    return sorted(
        row.mean for row in aggregate_by(assignments, ["cluster"], mean=mean).collect()
    )


def _find_farthest_profile(assignments: DataFrame) -> Centroid | None:
    candidates = assignments.filter(col("distance") > _TOLERANCE)
    farthest = candidates.orderBy(desc("distance"), "facility_id").first()
    return farthest and farthest.profile
