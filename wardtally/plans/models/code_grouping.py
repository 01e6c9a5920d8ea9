"""Propose the catalog's suggested grouping by clustering codes on three sets of features.

* **Description embedding** (``wording``). Code vectors are initialised randomly. Each iteration
  sets every n-gram to the mean of the codes whose descriptions contain it, then every code to the
  mean of its n-grams. Codes with directly or transitively related descriptions converge (power
  iteration clustering).
* **Co-occurrence** (``company``). The mean embedding of all codes recorded for the code's patients.
  It needs one pass over the patients and no pairwise join of codes.
* **Service mix** (``setting``). The share of the code's encounters in each service.

All features are mean-centred. Co-occurrence and service mix are shrunk towards zero for rare codes,
which are therefore clustered mainly by description.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from wardtally.functions.text import extract_word_ngrams
from wardtally.functions.vectors import (
    array_literal,
    subtract_vectors,
    length,
    mean_vector,
    scale_vector,
)
from wardtally.operators.joins import aggregate_by, with_totals
from wardtally.scratch import materialise
from wardtally.services import SERVICE_NAMES
from wardtally.sources.catalog import read_catalog_entries
from wardtally.sources.encounters import read_counted

_NGRAM_LENGTH = 7
_EMBEDDING_SIZE = 16
_EMBEDDING_ITERATIONS = 6

# Patient or encounter count at which shrinkage gives a feature half weight.
_HALF_WEIGHT_COUNT = 20


def learn_code_grouping(
    spark: SparkSession, data_dir: str, *, groups: int = 18, seed: int = 0
) -> DataFrame:
    """Cluster the catalog's codes by description, patient co-occurrence and service mix.

    Returns every code with its current ``suggested_group`` and its ``proposed_group``, which is
    named after the group's most frequent code.
    """
    catalog = read_catalog_entries(spark, data_dir, "description", "suggested_group")
    encounters = read_counted(spark, data_dir, "patient_id")
    embeddings = _embed_descriptions(catalog, groups, seed)
    usage_features = _build_cooccurrence_and_service_features(
        encounters.join(catalog, "code", "semi"), embeddings
    )
    codes = materialise(
        catalog.join(embeddings, "code", "left")
        .join(usage_features, "code", "left")
        .fillna(0, ["encounters", "patients"])
    )
    points = codes.select(
        "code",
        "description",
        "suggested_group",
        "encounters",
        _assemble_features(codes).alias("features"),
    )
    return with_totals(
        materialise(
            _cluster_points(materialise(points), groups, seed).drop("features")
        ),
        ["cluster"],
        proposed_group=expr("min_by(code, struct(-encounters, code))"),
        group_codes=count("*"),
    ).drop("cluster")


def _cluster_points(points: DataFrame, groups: int, seed: int) -> DataFrame:
    # KMeans fails if k exceeds the number of distinct points.
    num_clusters = len(points.select("features").distinct().take(groups))
    if num_clusters < 2:
        return points.withColumn("cluster", lit(0))
    return (
        KMeans(k=num_clusters, seed=seed, predictionCol="cluster")
        .fit(points)
        .transform(points)
    )


def _embed_descriptions(catalog: DataFrame, groups: int, seed: int) -> DataFrame:
    ngram = explode(extract_word_ngrams("description", _NGRAM_LENGTH)).alias("fragment")
    code_ngrams = with_totals(
        catalog.select("code", ngram), ["fragment"], codes=count("*")
    )
    # Drop n-grams found in one code (no links) or in more codes than a group holds (too generic).
    informative_ngrams = code_ngrams.filter(
        col("codes").between(2, max(2, catalog.count() // groups))
    )
    edges = materialise(informative_ngrams.drop("codes"))

    init_exprs = (
        f"xxhash64({seed:d}, {axis}, code) / pow(2, 63)"
        for axis in range(_EMBEDDING_SIZE)
    )
    code_vectors = catalog.selectExpr(
        "code", f"array({', '.join(init_exprs)}) AS wording"
    )
    mean_embedding = mean_vector("wording", _EMBEDDING_SIZE)
    for _ in range(_EMBEDDING_ITERATIONS):
        ngram_vectors = aggregate_by(
            edges.join(code_vectors, "code"), ["fragment"], wording=mean_embedding
        )
        code_vectors = materialise(
            aggregate_by(
                edges.join(ngram_vectors, "fragment"), ["code"], wording=mean_embedding
            )
        )
    # The vectors converge on one point, so centre and normalise to keep their direction from it.
    centred = code_vectors.withColumn(
        "wording", _mean_centre_vector(code_vectors, "wording", _EMBEDDING_SIZE)
    )
    inverse_norm = zeroifnull(try_divide(lit(1), length("wording")))
    return centred.withColumn("wording", scale_vector("wording", inverse_norm))


def _build_cooccurrence_and_service_features(
    encounters: DataFrame, embeddings: DataFrame
) -> DataFrame:
    """Compute each code's co-occurrence and service mix features in a single scan.

    Pre-aggregation limits each ``patient_id``, including null, to one row per catalog code.
    """
    service_aggs = {
        service: count_if(col("service") == service) for service in SERVICE_NAMES
    }
    patient_codes = aggregate_by(encounters, ["patient_id", "code"], **service_aggs)
    # Repartition by patient before the join to avoid shuffling the embedding vectors.
    patient_codes = patient_codes.repartition("patient_id").join(
        embeddings, "code", "left"
    )
    has_cooccurrence = isnotnull("patient_id") & (count("wording") > 1)
    has_embedding = isnotnull("wording").alias("described")
    patients = aggregate_by(
        patient_codes,
        ["patient_id"],
        cases=collect_list(struct("code", has_embedding, *SERVICE_NAMES)),
        mix=when(has_cooccurrence, mean_vector("wording", _EMBEDDING_SIZE)),
    )
    exploded = patients.selectExpr("inline(cases)", "mix")
    total_encounters = F.sum(sum(map(col, SERVICE_NAMES)))
    return aggregate_by(
        exploded.withColumn("mix", when(col("described"), col("mix"))),
        ["code"],
        patients=count("mix"),
        company=when(count("mix") > 0, mean_vector("mix", _EMBEDDING_SIZE)),
        encounters=total_encounters,
        setting=array(
            *(F.sum(service) / total_encounters for service in SERVICE_NAMES)
        ),
    )


def _assemble_features(codes: DataFrame) -> Column:
    def centre_and_shrink(vector_column: str, size: int, count_column: str) -> Column:
        return scale_vector(
            _mean_centre_vector(codes, vector_column, size),
            col(count_column) / (col(count_column) + _HALF_WEIGHT_COUNT),
        )

    return array_to_vector(
        concat(
            coalesce("wording", array_literal([0.0] * _EMBEDDING_SIZE)),
            centre_and_shrink("company", _EMBEDDING_SIZE, "patients"),
            centre_and_shrink("setting", len(SERVICE_NAMES), "encounters"),
        )
    )


def _mean_centre_vector(codes: DataFrame, vector_column: str, size: int) -> Column:
    """Subtract the mean from a vector column. Null vectors become zero vectors."""
    mean_values = (
        codes.dropna(subset=vector_column)
        .select(mean_vector(vector_column, size))
        .first()[0]
    )
    mean_literal = array_literal([value or 0.0 for value in mean_values])
    return subtract_vectors(coalesce(vector_column, mean_literal), mean_literal)
