"""Resumable end-to-end pipeline from raw logs to train and test tables."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultsmith.config import JobConfig
from faultsmith.operators.quantiles import compute_exact_quantiles
from faultsmith.plans.build import build_fault_dataset
from faultsmith.plans.ingest import convert_raw_text
from faultsmith.plans.split import read_split, split_dataset
from faultsmith.sources.file_hashes import describe_table_files, describe_text_files
from faultsmith.sources.staging import staged
from faultsmith.sources.storage import Journal

log = logging.getLogger(__name__)


def convert_stage(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Convert the raw logs into the readings table."""
    return convert_raw_text(
        spark, config.logs_path, config.readings_path, f"{config.work_path}/convert"
    )


def build_stage(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Inject faults, score and validate all classes, and write the labelled table."""
    work_path = f"{config.work_path}/build"
    return build_fault_dataset(
        spark, config.readings_path, config.labelled_path, work_path, config.recipe
    )


def run_all_stages(spark: SparkSession, config: JobConfig) -> list[str]:
    """Run the convert, build and split stages, each reading the output written by the previous stage.

    A completed stage records its inputs and the hash and size of its outputs under ``journal`` in its work
    directory. The stage is skipped while both are unchanged. Partially written or modified output has a different
    hash, so it is never treated as complete. Returns the names of the stages that ran.
    """
    executed_stages = []

    def run_stage(
        name: str, job: Callable, inputs: dict, output_paths: Sequence[str]
    ) -> dict:
        def fingerprint_outputs() -> dict:
            return {path: describe_table_files(spark, path) for path in output_paths}

        journal = Journal(spark, f"{config.work_path}/{name}/journal")
        last_run = journal.latest()
        if (
            last_run
            and last_run["inputs"] == inputs
            and last_run["outputs"] == fingerprint_outputs()
        ):
            log.info("Stage %s is up to date", name)
            return last_run["outputs"]
        log.info("Stage %s starts", name)
        job(spark, config)
        outputs = fingerprint_outputs()
        journal.append({"inputs": inputs, "outputs": outputs})
        executed_stages.append(name)
        return outputs

    recipe = config.recipe
    logs = describe_text_files(spark, config.logs_path)
    readings = run_stage(
        "convert", convert_stage, {"logs": logs}, [config.readings_path]
    )
    labelled = run_stage(
        "build",
        build_stage,
        {"readings": readings, "recipe": repr(recipe)},
        [config.labelled_path],
    )
    split_inputs = {
        "labelled": labelled,
        "seed": recipe.seed,
        "test_size": config.test_size,
    }
    run_stage(
        "split", split_dataset, split_inputs, [config.train_path, config.test_path]
    )
    return executed_stages


def summarise_run(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Return the row count, median score and split per engine and class in the written train and test tables."""
    keys = ["engine_id", "fault_label", "fault_type"]
    scores = staged(read_split(spark, config).select(*keys, "split", "anomaly_score"))
    medians = compute_exact_quantiles(
        scores, [*keys, "split"], "anomaly_score", {"median_score": 0.5}
    )
    return medians.select(
        *keys, F.col("value_count").alias("row_count"), "median_score", "split"
    )
