"""Stream files from an inbox directory and write to stored tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyweave.feeds import Feed
from tallyweave.session import PARTITIONS_SETTING, defaulted, shuffle_partitions
from tallyweave.sources.store import Changes, TableStore
from tallyweave.sources.time_layouts import with_iso_times

MergeFunction = Callable[[TableStore, DataFrame], Changes]

# Approximate micro-batch size in bytes when processing a backlog.
BATCH_BYTES_SETTING = "spark.tallyweave.maxBytesPerTrigger"
_BATCH_BYTES_PER_TASK = 2**27

_FILES_SCHEMA = "file_id bigint, exported_at timestamp_ntz, feed string, file_name string, file_bytes binary"
# State that never expires outgrows the heap, so use RocksDB with changelog checkpointing.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed_stream(spark: SparkSession, feed: Feed, inbox_dir: str) -> DataFrame:
    """Stream a feed's raw rows from Parquet files arriving in ``inbox_dir``."""
    columns_ddl = ", ".join(f"{column} string" for column in feed.cells)
    schema = f"row_id bigint, exported_at timestamp_ntz, {columns_ddl}"
    return with_iso_times(_read_inbox_stream(spark, inbox_dir, schema), feed)


def read_files_stream(spark: SparkSession, inbox_dir: str) -> DataFrame:
    """Stream delivered files, one per row, from Parquet files arriving in ``inbox_dir``."""
    return _read_inbox_stream(spark, inbox_dir, _FILES_SCHEMA)


def start_merge_query(
    stream_df: DataFrame,
    output_dir: str,
    merge_fn: MergeFunction,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that runs ``merge_fn`` on each micro-batch and commits to ``output_dir``.

    The query triggers at the given ``interval``, such as ``"5 minutes"``; if omitted, it processes
    the available data and stops. Each commit records its batch ID, so replaying a batch after a
    restart is idempotent.
    """
    spark = stream_df.sparkSession
    store = TableStore(spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not store.apply(f"batch {batch_id}", lambda: merge_fn(store, batch_df)):
            # Force evaluation: streaming state advances only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with defaulted(
        spark,
        {**_STATE_STORE_DEFAULTS, PARTITIONS_SETTING: str(shuffle_partitions(spark))},
    ):
        return writer.start(checkpointLocation=f"{output_dir}/_stream")


def _read_inbox_stream(spark: SparkSession, inbox_dir: str, schema: str) -> DataFrame:
    default_max_bytes = shuffle_partitions(spark) * _BATCH_BYTES_PER_TASK
    max_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(default_max_bytes))
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(inbox_dir)
    )
