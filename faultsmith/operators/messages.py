"""Deduplicate feed messages and select the latest version of each reading."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultsmith.schema import FEATURES, KEYS

VERSION_COLUMNS = ("received_at", "message_id")


def has_key() -> Column:
    return F.isnotnull("engine_id") & F.isnotnull("cycle")


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Deduplicate messages by ``message_id``. Streaming queries keep the seen IDs in the state store."""
    if feed.isStreaming:
        # Spark deduplicates before the shuffle only in batch queries. Do it explicitly for streams, or an
        # endlessly redelivered message would overload the single task that handles its ID.
        feed = feed.mapInArrow(_deduplicate_within_batches, feed.schema)
    return feed.dropDuplicates(["message_id"])


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indexes = np.unique(batch["message_id"], return_index=True)
        yield batch.take(first_indexes)


def get_latest_versions(feed: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest message's features and ``VERSION_COLUMNS`` per engine and cycle. Supports streaming."""
    latest = F.max(F.struct(*VERSION_COLUMNS, *FEATURES)).alias("_latest")
    grouped_df = feed.where(has_key()).groupBy(*KEYS).agg(latest, *aggregates)
    extra_columns = grouped_df.columns[len(KEYS) + 1 :]
    return grouped_df.select(
        *KEYS,
        *[f"_latest.{name}" for name in (*FEATURES, *VERSION_COLUMNS)],
        *extra_columns,
    )
