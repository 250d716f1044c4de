"""Store a labelled table partitioned by class, so that each class can be overwritten independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultsmith.catalog import HEALTHY, FaultClass
from faultsmith.schema import LABELLED_SCHEMA, READING_COLUMNS
from faultsmith.sources.tables import write_parquet


def write_classes(labelled: DataFrame, path: str) -> None:
    """Write the full labelled table partitioned by ``fault_label``. Null labels get their own partition."""
    write_parquet(labelled, path, partition_by="fault_label")


def read_classes(spark: SparkSession, path: str) -> DataFrame:
    """Read the full labelled table. Filters on ``fault_label`` benefit from partition pruning."""
    return (
        spark.read.schema(LABELLED_SCHEMA).parquet(path).select(*LABELLED_SCHEMA.names)
    )


def replace_class(scored_readings: DataFrame, fault: FaultClass, path: str) -> None:
    """Overwrite one class's partition with ``scored_readings``, leaving other partitions untouched."""
    labelled = scored_readings.select(
        *READING_COLUMNS, "anomaly_score", *fault.label_columns()
    )
    if labelled.isEmpty():
        # Dynamic partition overwrite only replaces partitions that have rows in the input.
        write_parquet(labelled.drop("fault_label"), f"{path}/fault_label={fault.label}")
    else:
        labelled.write.partitionBy("fault_label").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(path, "overwrite")


def restore_healthy(source: DataFrame, path: str) -> None:
    """Rebuild the healthy class from the source readings. Its scores are null until it is rescored."""
    replace_class(
        source.withColumn("anomaly_score", F.lit(None).cast("double")), HEALTHY, path
    )
