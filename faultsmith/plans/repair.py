"""Job that repairs a delivered labelled dataset that fails its integrity checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultsmith.catalog import STANDARD_CATALOG, FaultClass
from faultsmith.functions.values import is_complete
from faultsmith.operators.checks import check_balance_and_missing, enforce
from faultsmith.operators.joins import lookup_join
from faultsmith.operators.labelling import is_healthy
from faultsmith.parallelism import get_shuffle_partitions
from faultsmith.plans.outputs import write_quarantine
from faultsmith.schema import (
    FEATURES,
    KEYS,
    LABELLED_ORDER,
    LABELLED_SCHEMA,
    READING_COLUMNS,
)
from faultsmith.sources.staging import Stage, scratch_tables
from faultsmith.sources.tables import write_parquet

COPIES_PER_LOT = 1 << 16


def repair_fault_dataset(
    spark: SparkSession,
    labelled_path: str,
    source_path: str,
    repaired_path: str,
    work_path: str,
    catalog: Sequence[FaultClass] = STANDARD_CATALOG,
) -> DataFrame:
    """Deduplicate a Parquet table to one valid row per reading and class, dropping readings that lack a class.

    A healthy row is valid if it exists in the source, and a faulty row if it matches the selected healthy row outside
    its target sensors. The first valid row in sort order is selected, and types and targets come from the catalog.
    All other rows are written to ``work_path/quarantine`` with a ``reason``. Returns the repaired table as written.
    """
    labelled = spark.read.parquet(labelled_path).select(*LABELLED_SCHEMA.names)
    source = spark.read.parquet(source_path).select(*READING_COLUMNS)
    with scratch_tables(spark) as stage:
        flagged = stage(
            _flag_unselected_rows(
                stage(_flag_invalid_rows(labelled, source, catalog, stage)),
                len(catalog),
            )
        )
        catalog_entry = _lookup_by_label(
            catalog, [F.struct(*fault.label_columns()) for fault in catalog]
        )
        selected = flagged.where(F.isnull("reason"))
        repaired = selected.withColumns(
            {name: catalog_entry[name] for name in ("fault_type", "fault_target")}
        )
        repaired = repaired.select(*LABELLED_SCHEMA.names)
        if not repaired.isEmpty():
            enforce(check_balance_and_missing(repaired))
        write_quarantine(_get_rejected_rows(flagged), work_path)
        write_parquet(repaired, repaired_path)
    return spark.read.schema(LABELLED_SCHEMA).parquet(repaired_path)


def _lookup_by_label(catalog: Sequence[FaultClass], values: Sequence[Column]) -> Column:
    """Return the entry of ``values`` for a row's label, or null if the label is not in the catalog."""
    labels = F.lit([fault.label for fault in catalog]).cast("array<long>")
    return F.map_from_arrays(labels, F.array(*values))[F.col("fault_label")]


def _flag_invalid_rows(
    labelled: DataFrame, source: DataFrame, catalog: Sequence[FaultClass], stage: Stage
) -> DataFrame:
    """Return each distinct row with its count in ``copies`` and a rejection ``reason`` (null if valid)."""
    distinct = labelled.groupBy(*labelled.columns).agg(F.count("*").alias("copies"))
    joined = distinct.join(
        source.distinct().withColumn("in_source", F.lit(True)),
        list(READING_COLUMNS),
        "left",
    )
    non_target_masks = [
        [name not in fault.sensors for name in FEATURES] for fault in catalog
    ]
    non_target_mask = _lookup_by_label(catalog, list(map(F.lit, non_target_masks)))
    row_reason = (
        F.when(
            ~is_complete(labelled, [*READING_COLUMNS, "anomaly_score"]), "incomplete"
        )
        .when(non_target_mask.isNull(), "unknown_label")
        .when(is_healthy() & F.isnull("in_source"), "not_in_source")
    )
    rows = stage(joined.select(*distinct.columns, row_reason.alias("reason")))
    features = F.array(*FEATURES)
    healthy_rows = (
        rows.where(is_healthy() & F.isnull("reason"))
        .groupBy(*KEYS)
        .agg(F.min(features).alias("twin"))
    )
    changed_mask = F.zip_with(
        features, "twin", lambda value, healthy_value: value != healthy_value
    )
    changed_off_target = F.array_contains(
        F.zip_with(changed_mask, non_target_mask, lambda x, y: x & y), True
    )
    pair_reason = F.when(F.isnull("twin"), "no_healthy_twin").when(
        ~is_healthy() & changed_off_target, "changed_off_target"
    )
    return (
        lookup_join(rows, healthy_rows, KEYS, "left")
        .withColumn("reason", F.coalesce("reason", pair_reason))
        .drop("twin")
    )


def _flag_unselected_rows(rows: DataFrame, class_count: int) -> DataFrame:
    """Set a rejection ``reason`` on valid rows that deduplication drops or whose reading lacks a class."""
    sort_key = F.struct(*FEATURES, "anomaly_score", "fault_type", "fault_target")
    min_rows = (
        rows.where(F.isnull("reason"))
        .groupBy(*LABELLED_ORDER)
        .agg(F.min(sort_key).alias("smallest"))
    )
    candidates = min_rows.withColumn(
        "classes", F.count("*").over(Window.partitionBy(*KEYS))
    )
    reason = F.when(F.col("classes") < class_count, "class_missing").when(
        sort_key != F.col("smallest"), "surplus"
    )
    joined = lookup_join(rows, candidates, LABELLED_ORDER, "left")
    return joined.select(
        *LABELLED_SCHEMA.names, "copies", F.coalesce("reason", reason).alias("reason")
    )


def _get_rejected_rows(flagged: DataFrame) -> DataFrame:
    """Return all copies of rejected rows and extra copies of selected rows, batched across tasks to avoid skew."""
    rejected = flagged.withColumn(
        "left", F.col("copies") - F.isnull("reason").cast("long")
    ).where("left > 0")
    batches = rejected.withColumn(
        "done",
        F.explode(F.sequence(F.lit(0), F.col("left") - 1, F.lit(COPIES_PER_LOT))),
    )
    batch_size = F.least(F.col("left") - F.col("done"), F.lit(COPIES_PER_LOT)).cast(
        "int"
    )
    reasons = F.explode(
        F.array_repeat(F.coalesce("reason", F.lit("surplus")), batch_size)
    ).alias("reason")
    return batches.repartition(get_shuffle_partitions(flagged.sparkSession)).select(
        *LABELLED_SCHEMA.names, reasons
    )
