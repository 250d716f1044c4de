"""File stream sources and helpers for writing streaming queries to tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from faultsmith.parallelism import SHUFFLE_PARTITIONS_SETTING, get_shuffle_partitions
from faultsmith.schema import FEED_SCHEMA
from faultsmith.sources.raw_logs import LOG_LINE_END
from faultsmith.sources.storage import warn_of_skipped_files
from faultsmith.sources.text_files import named_lines
from faultsmith.sources.versioned import VersionedTable

BATCH_BYTES_PER_PARTITION = 64 << 20

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query and a function that reads its output as of the last completed micro-batch."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.read()


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # Include late-arriving files: by default, Spark ignores files over a week older than the newest one.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    # Cap the micro-batch size so a large backlog is processed and committed incrementally.
    return reader.option(
        "maxBytesPerTrigger", BATCH_BYTES_PER_PARTITION * get_shuffle_partitions(spark)
    )


def stream_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream feed messages from existing and new Parquet files at ``path``."""
    return (
        _create_stream_reader(spark, files_per_batch).schema(FEED_SCHEMA).parquet(path)
    )


def stream_lines(
    spark: SparkSession, log_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from existing and new log files under ``log_dir``."""
    warn_of_skipped_files(spark, log_dir)
    return named_lines(
        _create_stream_reader(spark, files_per_batch).text(
            log_dir, lineSep=LOG_LINE_END
        ),
        log_dir,
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, path: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a streaming query checkpointed at ``path/checkpoint``.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped; otherwise it processes the
    available data and terminates. No watermark is set because late messages must never be dropped. State
    therefore grows with the feed and is stored on disk in RocksDB unless the session configures another store.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{path}/checkpoint").trigger(
        **trigger
    )
    # A query copies the session config on start, so the config can be restored immediately afterwards.
    defaults = {
        _STATE_STORE_SETTING: _ROCKSDB_PROVIDER,
        SHUFFLE_PARTITIONS_SETTING: str(get_shuffle_partitions(spark)),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        return writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_upsert_stream(
    agg_df: DataFrame, key_columns: Sequence[str], path: str, interval: str | None
) -> StreamJob:
    """Upsert each micro-batch's updated rows from a streaming aggregation into the table at ``path/table``.

    Writes are idempotent: a batch replayed after a restart overwrites the same keys with the same rows.
    """
    table = VersionedTable(
        agg_df.sparkSession, f"{path}/table", agg_df.schema, key_columns
    )
    writer = agg_df.writeStream.outputMode("update").foreachBatch(
        lambda updates_df, _: table.replace(updates_df)
    )
    return StreamJob(start(agg_df.sparkSession, writer, path, interval), table.read)
