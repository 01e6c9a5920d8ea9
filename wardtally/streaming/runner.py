"""Run streaming queries with exactly-once output across restarts."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wardtally import files
from wardtally.scratch import materialise, scratch_scope
from wardtally.session import is_local, get_shuffle_partitions
from wardtally.sinks.table import Batch

# For state that grows with the data. Spark's default state store keeps it all on executor heaps.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, Batch], None],
    *,
    name: str,
    out_dir: str,
    every: str | None,
    mode: str = "append",
    reduce: Callable[[DataFrame], DataFrame] = lambda df: df,
    state_on_disk: bool = False,
) -> None:
    """Call ``write_batch`` on each micro-batch until the input is exhausted or the query stops.

    Args:
        stream_df: The streaming DataFrame.
        write_batch: Called with each micro-batch's rows and ``Batch`` identifier. The last batch
            may be replayed after a restart, so it must pass the identifier to the tables it
            writes to keep those writes idempotent.
        name: The name of the query and of its checkpoint under ``out_dir``.
        out_dir: The job's output folder. The checkpoint and tables must be kept together.
        every: The trigger interval, or ``None`` to process all available data and return.
        mode: The streaming output mode.
        reduce: Reduces each batch before it is materialised for ``write_batch``, which may read
            it multiple times.
        state_on_disk: Whether to apply ``ROCKSDB_STATE_SETTINGS``. Values already set on the
            session take precedence.
    """
    spark = stream_df.sparkSession
    checkpoint_dir = f"{out_dir}/checkpoints/{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            # AQE is disabled in a stateful query's own session, so it cannot split skewed keys.
            write_batch(
                materialise(reduce(batch_df), read_by=spark), Batch(name, batch_id)
            )

    writer = (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(process_batch)
    )
    with _override_settings(spark, _get_state_store_settings(spark, state_on_disk)):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not files.list_folder(spark, f"{checkpoint_dir}/offsets"):
        # No input has ever arrived. Write an empty batch so the output tables still exist.
        write_batch(
            reduce(spark.createDataFrame([], stream_df.schema)), Batch(f"{name} idle")
        )


def _get_state_store_settings(spark: SparkSession, on_disk: bool) -> dict[str, str]:
    defaults = ROCKSDB_STATE_SETTINGS if on_disk else {}
    settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    if is_local(spark):
        # Each state partition costs one commit per batch, and local mode never scales out.
        num_cores = spark.sparkContext.defaultParallelism
        settings["spark.sql.shuffle.partitions"] = str(
            min(num_cores, get_shuffle_partitions(spark))
        )
    return settings


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit.

    A query copies the session's settings at startup, so the overrides are only needed until then.
    """
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
