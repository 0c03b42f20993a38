"""Helpers for reading file streams, starting streaming queries and publishing micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from rimeforge.errors import TargetExistsError
from rimeforge.settings import configured, is_single_node
from rimeforge.sources.releases import (
    Draft,
    Release,
    begin_release,
    is_published,
    open_release,
)

# Maximum number of files per micro-batch.
FILES_PER_BATCH = 1000

_LAST_BATCH_KEY = "last_batch"

_ROCKSDB_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory, at most ``files_per_batch`` per micro-batch."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(input_dir)


def start(
    writer: DataStreamWriter, target: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start the query with ``trigger_interval`` (e.g. ``"1 minute"``), or else ``availableNow``."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{target}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def publish_batches(
    stream: DataFrame,
    target: str,
    update_draft: Callable[[Draft, DataFrame], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Publish one version of the release at ``target`` per micro-batch.

    The batch id is committed with the tables, which makes replays after a failure idempotent:
    a published batch is skipped, and an unpublished one is reprocessed from the same version.
    """
    latest_release: Release | None = None

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal latest_release
        if latest_release is None and is_published(batch.sparkSession, target):
            latest_release = open_release(batch.sparkSession, target)
        draft = (
            latest_release.revise()
            if latest_release
            else begin_release(batch.sparkSession, target)
        )
        last_batch_id = draft.notes.get(_LAST_BATCH_KEY, -1)
        if batch_id < last_batch_id:
            raise TargetExistsError(
                f"{target} is at batch {last_batch_id}, ahead of its checkpoint"
            )
        batch.persist()
        try:
            # Consuming the batch commits the state store, which is required even for skipped batches.
            batch.write.format("noop").mode("append").save()
            if batch_id > last_batch_id:
                # The stateful operator that prevents adaptive query execution has already run.
                with configured(
                    batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
                ):
                    update_draft(draft, batch)
                draft.notes[_LAST_BATCH_KEY] = batch_id
                latest_release = draft.publish()
        finally:
            batch.unpersist()

    with configured(stream.sparkSession, _state_defaults(stream.sparkSession)):
        return start(
            stream.writeStream.foreachBatch(publish_batch), target, trigger_interval
        )


def _state_defaults(spark: SparkSession) -> dict[str, str]:
    """Return stateful streaming defaults for config keys that the session has not set.

    State grows unbounded without a watermark, so it is stored in RocksDB instead of on the heap.
    State partitions are never coalesced, so on a single node they are capped at the core count.
    """
    defaults = dict(_ROCKSDB_CONFIG)
    if is_single_node(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
