"""Batch job that builds the labelled dataset from healthy readings."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultsmith.config import STANDARD_RECIPE, Recipe
from faultsmith.functions.values import filter_complete_rows, is_complete
from faultsmith.models.anomaly import AnomalyModel
from faultsmith.operators.checks import IntegrityError
from faultsmith.operators.labelling import is_healthy, generate_fault_classes
from faultsmith.operators.ordering import get_total_order_columns
from faultsmith.parallelism import run_concurrently
from faultsmith.plans.outputs import write_quarantine
from faultsmith.plans.verify import verify_dataset
from faultsmith.schema import LABELLED_SCHEMA, READING_SCHEMA
from faultsmith.sources.csv_tables import (
    read_csv_by_name,
    read_written_csv,
    filter_well_formed,
    expand_extra_columns,
    write_csv,
)
from faultsmith.sources.staging import Stage, scratch_tables
from faultsmith.sources.storage import exists

log = logging.getLogger(__name__)


def fit_model(readings: DataFrame, recipe: Recipe) -> AnomalyModel:
    """Fit the anomaly model on healthy readings, ignoring incomplete rows."""
    healthy = filter_complete_rows(readings)
    return AnomalyModel.fit(
        healthy, trees=recipe.trees, sample_size=recipe.sample_size, seed=recipe.seed
    )


def inject_faults(readings: DataFrame, recipe: Recipe) -> DataFrame:
    """Return one copy of each complete reading per class, with that class's fault injected."""
    return generate_fault_classes(
        readings, recipe.catalog, recipe.seed, recipe.faults, recipe.custom_faults
    )


def score_and_publish(
    classes: DataFrame,
    readings: DataFrame,
    model: AnomalyModel,
    recipe: Recipe,
    work_path: str,
    publish: Callable[[DataFrame], None],
) -> None:
    """Score the classes generated from ``readings`` once, and pass them to ``publish`` only if no fatal check fails.

    The scored rows are staged so that each check reads only the classes and columns it needs.
    """
    with scratch_tables(classes.sparkSession) as stage:
        scored = _stage_classes(
            classes.withColumn("anomaly_score", model.score()), stage
        )
        labelled = scored.select(
            *get_total_order_columns(scored, LABELLED_SCHEMA.names)
        )
        check_classes(
            labelled, readings, model, recipe, work_path, lambda: publish(labelled)
        )


def check_classes(
    labelled: DataFrame,
    readings: DataFrame,
    model: AnomalyModel,
    recipe: Recipe,
    work_path: str,
    publish: Callable[[], None] = lambda: None,
) -> None:
    """Validate the scored classes of ``readings``. Raise ``IntegrityError`` on a fatal failure, else call ``publish``."""
    complete_readings = filter_complete_rows(readings)
    if complete_readings.isEmpty():
        log.warning("There is no complete reading to label")
        publish()
        return
    # The class balance check cannot detect empty classes.
    for fault in recipe.custom_faults:
        if labelled.where(F.col("fault_label") == fault.label).isEmpty():
            raise IntegrityError(
                f"failed checks: class_balance (the rule of {fault.fault_type} returned no rows)"
            )
    verify_dataset(
        labelled,
        complete_readings,
        strict=True,
        work_path=work_path,
        publish=publish,
        scored=model.scaler.features,
    )


def _stage_classes(scored: DataFrame, stage: Stage) -> DataFrame:
    """Stage the healthy class in its own partition, keeping the faulty copies of each reading adjacent.

    The copies differ in only a few values, so this order greatly improves compression of staged and published files.
    """
    label = F.col("fault_label")
    with_partition_key = scored.withColumns(
        {"_label": label, "fault_label": F.when(is_healthy(), label)}
    )
    staged = stage(with_partition_key, partition_by="fault_label")
    faulty = staged.where(label.isNull()).withColumn("fault_label", F.col("_label"))
    return staged.where(is_healthy()).unionByName(faulty).drop("_label")


def _has_rows(spark: SparkSession, labelled_path: str) -> bool:
    return (
        exists(spark, labelled_path)
        and not read_written_csv(spark, labelled_path, LABELLED_SCHEMA).isEmpty()
    )


def build_fault_dataset(
    spark: SparkSession,
    readings_path: str,
    labelled_path: str,
    work_path: str,
    recipe: Recipe = STANDARD_RECIPE,
) -> DataFrame:
    """Build the labelled CSV table from the readings CSV table and return its 30 standard columns.

    Columns are matched by name, and extra columns are passed through to every class in the output. ``recipe``
    specifies the seed, forest size and faults, including custom faults. If a fatal check fails,
    ``IntegrityError`` is raised and existing output is left unchanged. Under ``work_path``, incomplete and malformed
    records are written to ``quarantine``, check results and both median scores to ``checks``, and the model to ``model``.
    Large tables are written compressed; see ``write_csv``.
    """
    with scratch_tables(spark) as stage:
        parsed, extra_columns = read_csv_by_name(spark, readings_path, READING_SCHEMA)
        records = stage(parsed)
        readings = filter_well_formed(records)
        invalid_records = records.where(
            F.isnotnull("malformed_line") | ~is_complete(readings)
        )
        model, classes, _ = run_concurrently(
            spark,
            lambda: fit_model(readings, recipe),
            lambda: inject_faults(readings, recipe),
            lambda: write_quarantine(
                expand_extra_columns(invalid_records, extra_columns), work_path
            ),
        )

        def publish(labelled: DataFrame) -> None:
            if not model.scaler.row_count and _has_rows(spark, labelled_path):
                raise IntegrityError(
                    f"{readings_path} has no complete reading, so the earlier labelled table is kept"
                )
            write_csv(
                expand_extra_columns(labelled, extra_columns),
                labelled_path,
                row_count=labelled.count(),
            )

        score_and_publish(classes, readings, model, recipe, work_path, publish)
    model.save(spark, f"{work_path}/model")
    return read_written_csv(spark, labelled_path, LABELLED_SCHEMA)
