"""Tests for upserting a feed into stored readings and refreshing a stored labelled dataset."""

import pytest
from faultsmith.plans import refresh
from faultsmith.plans.upsert import ReadingStore
from faultsmith.queries.datasets import UPSERT_TELEMETRY_SQL, refresh_fault_dataset_job
from faultsmith.queries.sql_parts import (
    IS_COMPLETE,
    HAS_KEY,
    DISTINCT_MESSAGES_SUBQUERY,
)
from faultsmith.schema import FEED_SCHEMA
from faultsmith.sources.tables import load_table
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import (
    awkward_tables,
    make_fleet_readings,
    make_dataframe,
    message,
    shuffle_and_split,
)
from tests.settings import capture_partition_reads


def test_merge_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    store = ReadingStore(spark, str(tmp_path))
    store.create(load_table(spark, awkward_dir, "telemetry"))
    batches = shuffle_and_split(awkward_tables()["telemetry_feed"], 3)
    for batch in [*batches, batches[0]]:
        store.merge(spark.createDataFrame(batch))

    assert_same_rows(store.read(), run_sql(UPSERT_TELEMETRY_SQL, awkward_dir))
    missing_key_filter = f"WHERE NOT ({HAS_KEY})"
    quarantine = spark.read.parquet(f"{tmp_path}/keyless_readings")
    assert_same_rows(
        quarantine, run_sql(f"FROM telemetry {missing_key_filter}", awkward_dir)
    )
    assert_same_rows(
        store.keyless_messages.read(),
        run_sql(f"FROM {DISTINCT_MESSAGES_SUBQUERY} {missing_key_filter}", awkward_dir),
    )


def test_single_key_merge_reads_and_writes_one_partition(spark, tmp_path, monkeypatch):
    store = ReadingStore(spark, str(tmp_path))
    store.create(make_dataframe(spark, make_fleet_readings(engines=30, cycles=2)))
    folders_before = set(store.table.live_folders())
    partition_reads = capture_partition_reads(monkeypatch)
    store.merge(make_dataframe(spark, [message(1, 7, 2)], FEED_SCHEMA))
    assert (
        len(partition_reads) == 1
        and len(folders_before) > 4
        and len(set(store.table.live_folders()) ^ folders_before) == 1
    )


def test_refreshed_dataset_has_all_fault_classes_for_each_merged_engine_history(
    spark, awkward_dir
):
    expected_sql = f"""
        SELECT engine_id, fault_label, count(*) AS row_count, max(cycle) AS last_cycle,
               engine_id IN (SELECT engine_id FROM telemetry_feed WHERE {HAS_KEY}) AS rebuilt
        FROM ({UPSERT_TELEMETRY_SQL}), fault_catalog WHERE {IS_COMPLETE} GROUP BY engine_id, fault_label"""
    summary = refresh_fault_dataset_job(spark, awkward_dir).where(
        "median_score BETWEEN -0.5 AND 0.5"
    )
    assert_same_rows(summary.drop("median_score"), run_sql(expected_sql, awkward_dir))
