"""Command-line interface. A failed job propagates its exception and exits with a non-zero status."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultsmith.config import JobConfig
from faultsmith.functions.values import filter_complete_rows
from faultsmith.models.anomaly import AnomalyModel
from faultsmith.plans.end_to_end import build_stage, convert_stage, run_all_stages
from faultsmith.plans.inspection import export_sample, inspect_dataset, inspect_split
from faultsmith.plans.refresh import DatasetStore
from faultsmith.plans.repair import repair_fault_dataset
from faultsmith.plans.split import read_sides, split_csv_exports, split_dataset
from faultsmith.plans.sweep import STRENGTHS, sweep_fault_strengths
from faultsmith.plans.verify import record_manifest, verify_dataset
from faultsmith.queries import TOPICS, get_all_queries, get_topic_queries
from faultsmith.schema import (
    FEED_SCHEMA,
    LABELLED_SCHEMA,
    READING_COLUMNS,
    READING_SCHEMA,
)
from faultsmith.session import checkpoint_dataframe, get_session
from faultsmith.sources.csv_tables import read_csv_by_name, filter_well_formed
from faultsmith.sources.file_hashes import hash_stored_files
from faultsmith.streaming import feed as feed_jobs
from faultsmith.streaming.alerts import raise_alerts
from faultsmith.streaming.logs import convert_logs
from faultsmith.streaming.runner import stream_feed, stream_lines

_FEED_JOBS = ("readings", "statistics", "quality", "scores", "alerts", "drift")


def _load_readings(spark: SparkSession, config: JobConfig) -> DataFrame:
    raw_df, _ = read_csv_by_name(spark, config.readings_path, READING_SCHEMA)
    return filter_well_formed(raw_df).select(*READING_COLUMNS)


def _load_labelled(spark: SparkSession, config: JobConfig) -> DataFrame:
    raw_df, _ = read_csv_by_name(
        spark, config.labelled_path, LABELLED_SCHEMA, multiline=config.multiline_text
    )
    malformed_line = F.col("malformed_line")
    well_formed_check = F.assert_true(
        malformed_line.isNull(), F.concat(F.lit("malformed record: "), malformed_line)
    )
    return raw_df.where(well_formed_check.isNull()).select(*LABELLED_SCHEMA.names)


def _verify(spark: SparkSession, config: JobConfig) -> None:
    """Validate the labelled table against the readings and fail if any fatal check fails."""
    labelled_df = checkpoint_dataframe(_load_labelled(spark, config))
    accepted_df = filter_complete_rows(_load_readings(spark, config))
    verify_dataset(labelled_df, accepted_df, strict=True).show()


def _inspect(spark: SparkSession, config: JobConfig) -> None:
    """Report the shape, classes, missing values and scores of the labelled table."""
    inspect_dataset(
        checkpoint_dataframe(_load_labelled(spark, config)),
        f"{config.work_path}/inspect",
    ).show()


def _inspect_split(spark: SparkSession, config: JobConfig) -> None:
    """Report the shape of the train, test and full tables."""
    inspect_split(
        _load_labelled(spark, config),
        read_sides(spark, config),
        f"{config.work_path}/inspect",
    ).show()


def _write_sample(
    spark: SparkSession, config: JobConfig, target: str, rows: int
) -> None:
    """Write the first readings to a single CSV file."""
    export_sample(_load_readings(spark, config), target, rows)


def _write_manifest(spark: SparkSession, source: str, target: str) -> None:
    """Record the hash and size of a table's files and report changes since the previous manifest."""
    record_manifest(hash_stored_files(spark, source), target).show(truncate=False)


def _refresh(spark: SparkSession, config: JobConfig, source: str, target: str) -> None:
    """Apply Parquet feed messages to a stored dataset, creating it from the readings if it does not exist."""
    store = DatasetStore(spark, target, config.recipe)
    if not store.labelled.exists():
        store.create(checkpoint_dataframe(_load_readings(spark, config)))
    store.refresh(spark.read.schema(FEED_SCHEMA).parquet(source))


def _repair(spark: SparkSession, source: str, readings: str, target: str) -> None:
    """Keep the records of a labelled Parquet table that are valid in all classes and quarantine the rest."""
    repair_fault_dataset(spark, source, readings, f"{target}/repaired", target)


def _sweep(
    spark: SparkSession,
    readings: str,
    plans: str,
    spikes: str,
    forest: str,
    strengths: list[float],
) -> None:
    """Show the alarm rate of each planned fault at each strength."""
    report_df = sweep_fault_strengths(spark, readings, plans, spikes, forest, strengths)
    report_df.show(report_df.count())


def _stream_logs(
    spark: SparkSession, source: str, target: str, interval: str | None
) -> None:
    """Convert raw log files as they arrive."""
    convert_logs(stream_lines(spark, source), target, interval).finish().show(
        truncate=False
    )


def _stream_feed(
    spark: SparkSession,
    job: str,
    source: str,
    target: str,
    model: str | None,
    interval: str | None,
):
    """Incrementally update a table from a stream of Parquet feed messages."""

    def load_model() -> AnomalyModel:
        if not model:
            raise SystemExit(f"the job '{job}' needs --model")
        return AnomalyModel.load(spark, model)

    feed_df = stream_feed(spark, source)
    match job:
        case "readings":
            streaming_job = feed_jobs.upsert_readings(feed_df, target, interval)
        case "statistics":
            streaming_job = feed_jobs.track_engine_statistics(feed_df, target, interval)
        case "quality":
            streaming_job = feed_jobs.track_daily_quality(feed_df, target, interval)
        case "scores":
            streaming_job = feed_jobs.score_messages(
                feed_df, load_model(), target, interval
            )
        case "alerts":
            streaming_job = raise_alerts(feed_df, load_model(), target, interval)
        case _:
            streaming_job = feed_jobs.track_scaler_drift(
                feed_df, load_model().scaler, target, interval
            )
    streaming_job.finish().show()


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> None:
    """Run a named query on a directory of Parquet tables."""
    result_df = get_all_queries()[name](spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


def _list_queries() -> None:
    """List the named queries and their descriptions."""
    for topic in TOPICS:
        print(f"{topic}:")
        for name, query in get_topic_queries(topic).items():
            print(f"  {name:30}{query.__doc__}")


_COMMANDS = {
    "convert": convert_stage,
    "build": build_stage,
    "split": split_dataset,
    "split-exports": split_csv_exports,
    "run": run_all_stages,
    "verify": _verify,
    "inspect": _inspect,
    "inspect-split": _inspect_split,
    "sample": _write_sample,
    "manifest": _write_manifest,
    "refresh": _refresh,
    "repair": _repair,
    "sweep": _sweep,
    "follow-logs": _stream_logs,
    "follow-feed": _stream_feed,
    "query": _run_query,
    "queries": _list_queries,
}

# Each command's CLI arguments are looked up here by the parameter names of its handler.
_ARGUMENTS = {
    "config": (
        "config",
        {"type": JobConfig.from_file, "help": "YAML file with paths and settings"},
    ),
    "source": ("source", {"help": "folder to read"}),
    "target": ("target", {"help": "folder to write"}),
    "readings": ("readings", {"help": "Parquet table of healthy readings"}),
    "plans": ("plans", {"help": "Parquet table of planned drifts and biases"}),
    "spikes": ("spikes", {"help": "Parquet table of proposed spikes"}),
    "forest": (
        "forest",
        {"help": "Parquet table of the nodes of a forest with unscaled thresholds"},
    ),
    "strengths": ("--strengths", {"type": float, "nargs": "+", "default": STRENGTHS}),
    "job": ("job", {"choices": _FEED_JOBS}),
    "name": (
        "name",
        {
            "choices": list(get_all_queries()),
            "metavar": "name",
            "help": "see the command 'queries'",
        },
    ),
    "data_dir": ("data_dir", {"help": "folder with one Parquet table per name"}),
    "rows": ("--rows", {"type": int, "default": 3000}),
    "model": (
        "--model",
        {"help": "the folder 'model' that 'build' leaves in its work folder"},
    ),
    "interval": (
        "--interval",
        {"help": "keep running, with a batch every so often, such as '1 minute'"},
    ),
    "output": (
        "--output",
        {"help": "write the result to this new Parquet folder instead of showing it"},
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="faultsmith", description="Labelled fault data sets from sensor logs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, handler in _COMMANDS.items():
        summary = handler.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for parameter in inspect.signature(handler).parameters:
            if parameter != "spark":
                flag, options = _ARGUMENTS[parameter]
                subparser.add_argument(flag, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(_build_parser().parse_args(argv))
    handler = _COMMANDS[arguments.pop("command")]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("faultsmith").setLevel(logging.INFO)
    if "spark" in inspect.signature(handler).parameters:
        arguments["spark"] = get_session()
    handler(**arguments)
