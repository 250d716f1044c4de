"""A versioned Parquet table with atomic upserts by key."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultsmith.operators.joins import lookup_join
from faultsmith.operators.reshape import union_by_name
from faultsmith.parallelism import get_shuffle_partitions
from faultsmith.session import create_small_dataframe
from faultsmith.sources.storage import Journal

MAX_PARTS = 16
MAX_PARTITIONS = 4096

# Maps each partition to its parts as (directory name, row count) pairs, oldest first.
Layout = dict[str, list[tuple[str, int]]]
# Validates the written rows before they are committed, and raises to abort the commit.
TableValidator = Callable[[DataFrame], None]


class VersionedTable:
    """A merge-on-read table, hash-partitioned by the first key column, whose parts are tracked in a journal.

    Each write stores only the changed rows in a new directory and becomes visible once committed to the journal.
    Writes are therefore atomic and idempotent. When a partition exceeds ``MAX_PARTS`` parts, its small, recent
    parts are compacted. Large partitions are written and read by multiple tasks. Files are never deleted, so
    concurrent readers are unaffected; directories no longer listed by ``live_folders`` are left to the storage
    retention policy.

    Set ``partitioned=False`` for a table that is always read in full, to write its rows without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        partitioned=True,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema.toNullable()
        self.key = list(key)
        self._partitioned = partitioned
        self._stored_schema = (
            f"{self.schema.toDDL()}, _version long, _withdrawn boolean"
        )
        self._journal = Journal(spark, f"{path}/journal")

    def exists(self) -> bool:
        return self._journal.latest() is not None

    def live_folders(self) -> list[str]:
        """Return the directories referenced by the current table version."""
        return self._folders(self._state()["layout"])

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table, unaffected by later writes.

        ``near`` holds values of the leading key columns, used to prune partitions and row groups. The result
        then contains all matching rows, but may also contain others.
        """
        state = self._state()
        layout, predicate = state["layout"], F.lit(True)
        if near is not None:
            names = [name for name in self.key if name in near.columns]
            bounds = [F.array(F.min(name), F.max(name)) for name in names]
            partitions, *ranges = (
                self._typed(near, names)
                .agg(F.collect_set(self._partition(state)), *bounds)
                .first()
            )
            layout = {
                partition: layout[partition]
                for partition in partitions
                if partition in layout
            }
            for name, (low, high) in zip(names, ranges):
                predicate &= F.col(name).between(low, high)
        return (
            self._newest(layout, predicate)
            .where(~F.col("_withdrawn"))
            .select(*self.schema.names)
        )

    def overwrite(self, rows: DataFrame, check: TableValidator | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        state = self._state()
        self._publish(
            state,
            self._save(self._stamped(rows, self.schema.names, state), state, check),
        )

    def replace(
        self,
        rows: DataFrame,
        keys: DataFrame | None = None,
        check: TableValidator | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all stored rows with matching keys. An empty change is a no-op.

        To delete keys, pass them in ``keys``. Any that also appear in ``rows`` are upserted as usual.
        """
        state = self._state()
        changes = self._stamped(rows, self.schema.names, state)
        if keys is not None:
            changes = union_by_name(
                changes, self._stamped(keys, self.key, state, withdrawn=True)
            )
        if new_parts := self._save(changes, state, check):
            self._compact(
                self._publish(state, _append_parts(state["layout"], new_parts))
            )

    def _compact(self, state: dict) -> None:
        layout = state["layout"]
        start_indices = {
            partition: _find_compaction_start(parts)
            for partition, parts in layout.items()
            if len(parts) > MAX_PARTS
        }
        if start_indices:
            merged_df = self._newest(
                {
                    partition: layout[partition][start:]
                    for partition, start in start_indices.items()
                }
            )
            retained_parts = layout | {
                partition: layout[partition][:start]
                for partition, start in start_indices.items()
            }
            self._publish(
                state, _append_parts(retained_parts, self._save(merged_df, state))
            )

    def _state(self) -> dict:
        num_partitions = (
            min(get_shuffle_partitions(self.spark), MAX_PARTITIONS)
            if self._partitioned
            else 1
        )
        return self._journal.latest() or {
            "partitions": num_partitions,
            "version": 0,
            "layout": {},
        }

    def _publish(self, state: dict, layout: Layout) -> dict:
        state = state | {"version": state["version"] + 1, "layout": layout}
        self._journal.append(state)
        return state

    def _partition(self, state: dict) -> Column:
        return F.pmod(F.xxhash64(self.key[0]), state["partitions"]).cast("string")

    def _typed(self, rows: DataFrame, names: Sequence[str]) -> DataFrame:
        return rows.to(StructType([self.schema[name] for name in names]))

    def _stamped(
        self,
        rows: DataFrame,
        names: Sequence[str],
        state: dict,
        withdrawn: bool = False,
    ) -> DataFrame:
        metadata_columns = {
            "_version": F.lit(state["version"] + 1).cast("long"),
            "_withdrawn": F.lit(withdrawn),
        }
        return self._typed(rows, names).withColumns(metadata_columns)

    def _save(
        self, rows: DataFrame, state: dict, check: TableValidator | None = None
    ) -> Layout:
        part_id = uuid.uuid4().hex
        path = self._part(part_id)
        if self._partitioned or state["partitions"] > 1:
            # Rebalancing coalesces each small partition into one file and splits those skewed by a hot key.
            rebalanced_df = rows.withColumn("partition", self._partition(state)).hint(
                "rebalance", "partition"
            )
            rebalanced_df.sortWithinPartitions("partition", *self.key).write.parquet(
                path, partitionBy="partition"
            )
        else:
            rows.write.parquet(f"{path}/partition=0", compression="zstd")
        written_df = self.spark.read.schema(
            f"{self._stored_schema}, partition string"
        ).parquet(path)
        if check:
            check(written_df.where(~F.col("_withdrawn")).select(*self.schema.names))
        return {
            partition: [(part_id, count)]
            for partition, count in written_df.groupBy("partition").count().collect()
        }

    def _newest(self, layout: Layout, predicate: Column | str = "true") -> DataFrame:
        """Return the rows from the latest version of each key, including tombstones."""
        rows = self._load(layout).where(predicate)
        delta_parts = {name: parts[1:] for name, parts in layout.items()}
        if not any(delta_parts.values()):
            return rows
        latest_versions = (
            self._load(delta_parts)
            .where(predicate)
            .groupBy(*self.key)
            .agg(F.max("_version").alias("_newest"))
        )
        rows = lookup_join(rows, latest_versions, self.key, "left")
        return rows.where(F.col("_version") >= F.zeroifnull("_newest")).drop("_newest")

    def _load(self, layout: Layout) -> DataFrame:
        if paths := self._folders(layout):
            return self.spark.read.schema(self._stored_schema).parquet(*paths)
        return create_small_dataframe(self.spark, [], self._stored_schema)

    def _folders(self, layout: Layout) -> list[str]:
        return sorted(
            f"{self._part(part_id)}/partition={name}"
            for name, parts in layout.items()
            for part_id, _ in parts
        )

    def _part(self, part_id: str) -> str:
        return f"{self.path}/parts/{part_id}"


def _append_parts(layout: Layout, new_parts: Layout) -> Layout:
    return layout | {
        partition: [*layout.get(partition, ()), *parts]
        for partition, parts in new_parts.items()
    }


def _find_compaction_start(parts: list[tuple[str, int]]) -> int:
    """Return the index of the first part to compact.

    To limit write amplification, choose the first part that is no larger than all later parts combined,
    falling back to the second-to-last part.
    """
    sizes = [size for _, size in parts]
    return next(
        (index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])),
        len(parts) - 2,
    )
