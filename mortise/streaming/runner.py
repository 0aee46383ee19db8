"""Run streaming queries until all available input is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mortise.session import default_settings, is_local
from mortise.sources import files
from mortise.sources.scratch import scratch_scope, staged
from mortise.sources.store import Store

FILES_PER_BATCH = 1000

# State is unbounded without a watermark, so keep it in RocksDB rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _get_stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the streaming settings, with one shuffle partition per core in local mode.

    Each shuffle partition has its own state store, so the default 200 is excessive on one machine.
    """
    if not is_local(spark):
        return STATE_SETTINGS
    num_cores = spark.sparkContext.defaultParallelism
    return {**STATE_SETTINGS, "spark.sql.shuffle.partitions": str(num_cores)}


def process_available_batches(
    stream_df: DataFrame,
    store: Store,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``write_batch`` on each micro-batch not yet committed to the store's checkpoint.

    An interrupted batch is replayed on restart with the same id and rows. Each batch is staged
    first, so it is computed once however often the writer reads it, and the writer runs in the
    store's session, where adaptive query execution can split skewed joins. Scratch data is cleaned
    up after each batch.
    """

    def stage_and_write(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark), staged(batch_df, store.spark) as staged_df:
            write_batch(staged_df, batch_id)

    with default_settings(store.spark, _get_stream_settings(store.spark)):
        query = (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{store.root}/checkpoints/{name}")
            .trigger(availableNow=True)
            .foreachBatch(stage_and_write)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def empty_like(stream_df: DataFrame) -> DataFrame:
    """Return an empty static DataFrame with the stream's schema."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in stream_df.schema
    )
    return stream_df.sparkSession.range(0).select(*null_columns)


def transform_batches(
    stream_df: DataFrame,
    store: Store,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
    files_per_batch: int,
) -> DataFrame:
    """Apply ``transform`` to each micro-batch and return the results as a new stream.

    A stream-static join shuffles the entire static side for every batch and cannot split a hot key;
    joining each micro-batch as a static DataFrame can avoid both problems. Delivery is
    at-least-once: a replayed batch is written again, so the returned stream must be deduplicated.
    """
    staging_dir = f"{store.root}/relays/{name}"
    files.make_folder(store.spark, staging_dir)
    process_available_batches(
        stream_df,
        store,
        name,
        lambda batch_df, _: transform(batch_df).write.parquet(staging_dir, "append"),
    )
    schema = transform(empty_like(stream_df)).schema
    return files.read_parquet_stream(store.spark, staging_dir, schema, files_per_batch)
