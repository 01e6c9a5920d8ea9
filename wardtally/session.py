"""Spark session setup, with the settings that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterations and micro-batches rerun the same stages, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` under ``spark-submit``, which supplies it.

    Precedence, highest first: ``settings``, the ``spark-submit`` config, ``DEFAULT_SETTINGS``.
    """
    overrides = {**(settings or {}), **({"spark.master": master} if master else {})}
    # The launcher's config is only available after connecting to its JVM or starting a new one.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(list(overrides.items())))
    launcher_conf = SparkConf()
    defaults = {
        key: value
        for key, value in DEFAULT_SETTINGS.items()
        if not launcher_conf.contains(key)
    }
    return (
        SparkSession.builder.appName("wardtally")
        .config(map=defaults | overrides)
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")
