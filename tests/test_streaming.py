"""Tests that streaming jobs produce the same tables regardless of arrival order, batch boundaries and crashes."""

import os
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from faultsmith.functions.values import filter_complete_rows
from faultsmith.models.forest import Forest
from faultsmith.models.scaler import Scaler
from faultsmith.parallelism import run_concurrently
from faultsmith.queries import streams
from faultsmith.schema import FEED_SCHEMA
from faultsmith.session import create_small_dataframe
from faultsmith.sources.tables import load_table
from faultsmith.sources.versioned import MAX_PARTS, VersionedTable
from faultsmith.streaming import feed, logs
from faultsmith.streaming.alerts import AlertStore, raise_alerts
from faultsmith.streaming.runner import stream_feed, stream_lines
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import (
    awkward_tables,
    make_dataframe,
    format_log_line,
    message,
    make_reading,
    shuffle_and_split,
    table,
)
from tests.settings import capture_partition_reads, session_settings

JOBS = {
    "readings": (feed.upsert_readings, None, streams.STREAM_UPSERT_READINGS_SQL),
    "statistics": (feed.track_engine_statistics, None, streams.STREAM_ENGINE_STATS_SQL),
    "quality": (feed.track_daily_quality, None, streams.STREAM_DAILY_FEED_QUALITY_SQL),
    "drift": (feed.track_scaler_drift, "scaler", streams.STREAM_SCALER_DRIFT_SQL),
    "alerts": (raise_alerts, "forest", streams.STREAM_SPACED_ALERTS_SQL),
    "scores": (feed.score_messages, "forest", streams.STREAM_SCORE_FEED_SQL),
}


@pytest.fixture(scope="module")
def models(spark, awkward_dir) -> dict:
    return {
        None: [],
        "scaler": [
            Scaler.fit(
                filter_complete_rows(load_table(spark, awkward_dir, "telemetry"))
            )
        ],
        "forest": [Forest.from_table(load_table(spark, awkward_dir, "forest_nodes"))],
    }


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_batches_and_restarts_produce_same_table(
    spark, awkward_dir, models, tmp_path, monkeypatch, name
):
    job, model, sql = JOBS[name]
    input_dir = tmp_path / "inbox"
    batches = shuffle_and_split(awkward_tables()["telemetry_feed"], 3)
    input_dir.mkdir()

    def process_available():
        return job(
            stream_feed(spark, str(input_dir), files_per_batch=1),
            *models[model],
            f"{tmp_path}/out",
        ).finish()

    def write_then_crash(*args, write=VersionedTable.replace, **kwargs):
        write(*args, **kwargs)
        raise InterruptedError

    pq.write_table(batches[0], input_dir / "0.parquet")
    assert not process_available().isEmpty()

    pq.write_table(batches[1], input_dir / "1.parquet")
    # The scores job uses Spark's built-in file sink, which has no hook to inject a failure between write and commit.
    if name != "scores":
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(VersionedTable, "replace", write_then_crash)
            process_available()

    pq.write_table(batches[2], input_dir / "2.parquet")
    os.utime(input_dir / "2.parquet", (1e9, 1e9))
    assert_same_rows(process_available(), run_sql(sql, awkward_dir), tolerance=1e-9)


def test_all_streams_handle_many_batches_and_recover_from_compaction_failure(
    spark, awkward_dir, models, tmp_path, monkeypatch
):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "logs").mkdir()
    for index, batch in enumerate(
        shuffle_and_split(awkward_tables()["telemetry_feed"], MAX_PARTS + 4)
    ):
        pq.write_table(batch, tmp_path / f"inbox/{index}.parquet")
        (tmp_path / f"logs/{index}.txt").write_text(
            format_log_line(make_reading(1, index))
        )
    crashed_jobs = set()

    def crash_once_before_compaction_commit(
        table, state, layout, publish=VersionedTable._publish
    ):
        name = table.path.split("/")[-2]
        if name not in crashed_jobs and len(layout.get("0", ())) < len(
            state["layout"].get("0", ())
        ):
            crashed_jobs.add(name)
            raise InterruptedError
        return publish(table, state, layout)

    def run_and_verify_job(name: str) -> None:
        job, model, sql = JOBS[name]
        start_job = partial(
            job,
            stream_feed(spark, f"{tmp_path}/inbox", 1),
            *models[model],
            f"{tmp_path}/{name}",
        )
        if name != "scores":
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                start_job().finish()
        assert_same_rows(
            start_job().finish(), run_sql(sql, awkward_dir), tolerance=1e-9
        )

    monkeypatch.setattr(VersionedTable, "_publish", crash_once_before_compaction_commit)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        log_job = logs.convert_logs(
            stream_lines(spark, f"{tmp_path}/logs", 1), f"{tmp_path}/loaded"
        )
        run_concurrently(spark, *(partial(run_and_verify_job, name) for name in JOBS))
    assert [row.complete_lines for row in log_job.finish().collect()] == [1] * (
        MAX_PARTS + 4
    )


def test_alert_batch_reads_and_writes_only_affected_partition(
    spark, tmp_path, monkeypatch
):
    store = AlertStore(spark, str(tmp_path))
    alarms = spark.range(60).selectExpr(
        "id % 30 AS engine_id", "id AS cycle", "0.1D AS anomaly_score"
    )
    store.update(alarms.where("cycle < 59"))
    folders_before = {*store.alarms.live_folders(), *store.alerts.live_folders()}
    partition_reads = capture_partition_reads(monkeypatch)
    store.update(alarms.where("cycle = 59"))
    assert (
        len(partition_reads) == 1
        and len(
            folders_before
            ^ {*store.alarms.live_folders(), *store.alerts.live_folders()}
        )
        == 2
    )
    assert_same_rows(store.alerts.read().drop("suppressed_cycles"), alarms)


def test_running_job_updates_table_as_messages_arrive(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    job = feed.upsert_readings(
        stream_feed(spark, f"{tmp_path}/inbox"), f"{tmp_path}/out", "100 milliseconds"
    )

    def ingest_and_read(record: dict) -> list[tuple]:
        make_dataframe(spark, [record], FEED_SCHEMA).write.parquet(
            f"{tmp_path}/inbox", mode="append"
        )
        job.query.processAllAvailable()
        return job.read().select("sensor_1", "version_count").collect()

    try:
        assert ingest_and_read(message(1, 1, 1, minute=5, sensor_1=2.0)) == [(2.0, 1)]
        assert ingest_and_read(message(2, 1, 1, minute=4, sensor_1=3.0)) == [(2.0, 2)]
    finally:
        job.query.stop()


def test_bulk_redeliveries_are_reduced_before_stateful_deduplication(spark, tmp_path):
    pq.write_table(
        table([message(1, 1, 1)], FEED_SCHEMA).take([0] * 50_000),
        tmp_path / "flood.parquet",
    )
    job = feed.track_daily_quality(
        stream_feed(spark, f"{tmp_path}/flood.parquet"), f"{tmp_path}/out"
    )
    assert job.finish().select("message_count", "redelivered_count").collect() == [
        (1, 49_999)
    ]
    (dedupe,) = [
        state
        for state in job.query.lastProgress.stateOperators
        if state.operatorName == "dedupe"
    ]
    assert dedupe.customMetrics["numDroppedDuplicateRows"] < 10


def test_late_arriving_alarm_recomputes_subsequent_alerts(spark, tmp_path):
    store = AlertStore(spark, str(tmp_path))

    def update_and_read_alerts(*alarms: tuple[int, float]) -> list[tuple]:
        rows = [(1, *alarm) for alarm in alarms]
        store.update(
            create_small_dataframe(
                spark, rows, "engine_id long, cycle long, anomaly_score double"
            )
        )
        return sorted(store.alerts.read().drop("engine_id").collect())

    assert update_and_read_alerts((20, 0.1), (25, 0.2), (30, 0.3)) == [
        (20, 0.1, 1),
        (30, 0.3, 0),
    ]
    assert update_and_read_alerts((14, 0.4)) == [(14, 0.4, 1), (25, 0.2, 1)]
    assert update_and_read_alerts((25, 0.5), (34, 0.1), (35, 0.1)) == [
        (14, 0.4, 1),
        (25, 0.5, 2),
        (35, 0.1, 0),
    ]


def test_each_log_file_is_loaded_exactly_once(spark, tmp_path, monkeypatch):
    input_dir = tmp_path / "inbox"
    output_dir = f"{tmp_path}/out"
    input_dir.mkdir()

    def process_available():
        return logs.convert_logs(
            stream_lines(spark, str(input_dir), files_per_batch=1), output_dir
        ).finish()

    def crash(batch):
        raise InterruptedError

    assert process_available().isEmpty()
    # Synthetic lines: complete, blank, truncated and malformed.
    (input_dir / "a.txt").write_text(
        f"{format_log_line(make_reading(1, 1))}\n\n2 1 0.5\n3 x\n"
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(logs, "tally_lines", crash)
        process_available()

    (input_dir / "b.txt").write_text("2 1 0.5\n2 1 0.5\n")
    assert sorted(process_available().collect()) == [
        ("a.txt", 4, 1, 2, 1, 1, 2),
        ("b.txt", 2, 0, 2, 0, 0, 1),
    ]
    assert sorted(
        row.engine_id for row in spark.read.parquet(f"{output_dir}/readings").collect()
    ) == [1, 2, 2, 2]
    assert spark.read.parquet(f"{output_dir}/quarantine").select(
        "file_name", "line_text"
    ).collect() == [("a.txt", "3 x")]
