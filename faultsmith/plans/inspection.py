"""Jobs that profile, preview and sample a dataset."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultsmith.operators.ordering import (
    ascending,
    get_first_rows,
    get_total_order_columns,
)
from faultsmith.operators.profile import count_classes, profile_columns, get_table_shape
from faultsmith.operators.scores import compute_box_statistics
from faultsmith.operators.splits import compare_shapes
from faultsmith.parallelism import run_concurrently
from faultsmith.plans.outputs import write_reports
from faultsmith.schema import KEYS, LABELLED_ORDER
from faultsmith.session import checkpoint_dataframe
from faultsmith.sources.csv_tables import write_csv


def _get_preview_rows(
    df: DataFrame, sort_columns: Sequence[str], limit: int
) -> DataFrame:
    return get_first_rows(df, get_total_order_columns(df, sort_columns), limit)


def inspect_dataset(
    labelled: DataFrame, work_path: str, preview_rows: int = 200
) -> DataFrame:
    """Write the ``shape``, ``classes``, ``columns`` and ``preview`` reports for a labelled table to ``work_path``.

    Returns box plot statistics of the anomaly score per fault type.
    """

    def write_profile_reports() -> None:
        column_profile = checkpoint_dataframe(profile_columns(labelled))
        write_reports(
            work_path, columns=column_profile, shape=get_table_shape(column_profile)
        )

    class_counts = count_classes(labelled).orderBy("frequency_rank")
    preview = _get_preview_rows(labelled, ["fault_label", *KEYS], preview_rows)
    box_stats, *_ = run_concurrently(
        labelled.sparkSession,
        lambda: compute_box_statistics(labelled),
        lambda: write_reports(work_path, classes=class_counts, preview=preview),
        write_profile_reports,
    )
    return box_stats


def inspect_split(
    full_dataset: DataFrame,
    splits: Mapping[str, DataFrame],
    work_path: str,
    preview_rows: int = 5,
) -> DataFrame:
    """Write a preview of each split and of the full dataset, and return their shapes."""
    datasets = {**splits, "full": full_dataset}
    previews = {
        f"preview_{name}": _get_preview_rows(df, LABELLED_ORDER, preview_rows)
        for name, df in datasets.items()
    }
    write_reports(work_path, **previews)
    return compare_shapes(datasets, "full")


def export_sample(
    readings: DataFrame, sample_path: str, limit: int = 3000
) -> DataFrame:
    """Write the first ``limit`` readings by engine and cycle to one CSV file and return them with ``row_no``."""
    sample = checkpoint_dataframe(_get_preview_rows(readings, KEYS, limit))
    order = ascending(get_total_order_columns(readings, KEYS))
    write_csv(
        sample.coalesce(1).sortWithinPartitions(*order),
        sample_path,
        max_rows_per_file=limit,
    )
    return sample.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("row_no"), "*"
    )
