"""The stored readings table and the job that upserts new and corrected readings into it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from faultsmith.operators.joins import lookup_join
from faultsmith.operators.messages import (
    VERSION_COLUMNS,
    deduplicate_messages,
    has_key,
    get_latest_versions,
)
from faultsmith.plans.outputs import write_quarantine
from faultsmith.schema import FEED_SCHEMA, KEYS, READING_COLUMNS, READING_SCHEMA
from faultsmith.session import checkpoint_dataframe
from faultsmith.sources.versioned import VersionedTable

STORED_SCHEMA = StructType(
    [
        *READING_SCHEMA,
        StructField("origin", StringType()),
        *(FEED_SCHEMA[name] for name in VERSION_COLUMNS),
    ]
)


class ReadingStore:
    """Readings keyed by engine and cycle, each with an ``origin`` of ``kept``, ``updated`` or ``inserted``.

    Each row stores the version of its source message, so merges are idempotent and order-independent,
    and an older message never overwrites a newer one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.table = VersionedTable(spark, f"{path}/readings", STORED_SCHEMA, KEYS)
        self.keyless_messages = VersionedTable(
            spark, f"{path}/keyless_messages", FEED_SCHEMA, ["message_id"]
        )

    def create(self, readings: DataFrame) -> None:
        """Load the initial ``readings``, quarantining rows without an engine or cycle in ``keyless_readings``."""
        write_quarantine(readings.where(~has_key()), self.path, "keyless_readings")
        null_versions = {
            name: F.lit(None).cast(FEED_SCHEMA[name].dataType)
            for name in VERSION_COLUMNS
        }
        self.table.overwrite(
            readings.where(has_key()).withColumns(
                {"origin": F.lit("kept"), **null_versions}
            )
        )

    def merge(self, feed: DataFrame) -> None:
        """Upsert the latest message per key, replacing all stored rows for that key. Only changes are written."""
        self.keyless_messages.replace(deduplicate_messages(feed.where(~has_key())))
        incoming = checkpoint_dataframe(get_latest_versions(feed))
        existing = (
            lookup_join(
                self.table.read(near=incoming),
                incoming.select(*KEYS),
                KEYS,
                "left_semi",
            )
            .groupBy(*KEYS)
            .agg(
                F.max(F.struct(*VERSION_COLUMNS)).alias("version"),
                F.bool_or(F.col("origin") != "inserted").alias("known"),
            )
        )
        is_newer = F.isnull("version") | (F.struct(*VERSION_COLUMNS) > F.col("version"))
        origin = F.when(F.col("known"), "updated").otherwise("inserted")
        self.table.replace(
            incoming.join(existing, list(KEYS), "left")
            .where(is_newer)
            .withColumn("origin", origin)
        )

    def read(self) -> DataFrame:
        """Return the current readings with their ``origin``."""
        return self.table.read().drop(*VERSION_COLUMNS)

    def histories(self, engines: DataFrame) -> DataFrame:
        """Return the current readings for ``engines``, scanning only their partitions."""
        return lookup_join(
            self.table.read(near=engines), engines, ["engine_id"], "left_semi"
        ).select(*READING_COLUMNS)
