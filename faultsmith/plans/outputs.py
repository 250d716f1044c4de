"""Helpers that write reports and quarantined rows to a job's work directory."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from faultsmith.parallelism import run_concurrently
from faultsmith.sources.csv_tables import write_csv
from faultsmith.sources.tables import write_parquet

log = logging.getLogger(__name__)


def write_reports(work_path: str, **reports: DataFrame) -> None:
    """Write each report as human-readable CSV to ``work_path/<name>``."""
    spark = next(iter(reports.values())).sparkSession
    run_concurrently(
        spark,
        *[
            partial(write_csv, report, f"{work_path}/{name}")
            for name, report in reports.items()
        ],
    )
    log.info("Reports written to %s: %s", work_path, ", ".join(reports))


def write_quarantine(df: DataFrame, work_path: str, name: str = "quarantine") -> None:
    """Quarantine rejected rows as Parquet, which preserves malformed values exactly."""
    write_parquet(df, f"{work_path}/{name}")
    log.info("Unusable rows, if any, set aside in %s/%s", work_path, name)
