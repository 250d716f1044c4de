"""Feature attribution for engine alarms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultsmith.models.forest import Forest
from faultsmith.operators.reshape import element_at_position
from faultsmith.operators.scores import ALARM_THRESHOLD


def explain_alarms(
    readings: DataFrame, forest: Forest, entity_col: str = "engine_id"
) -> DataFrame:
    """Return ``alarm_count`` and ``mean_contribution`` per engine and feature, over readings that raised an alarm.

    A contribution is the reduction in path length due to a feature's splits; higher values mean earlier isolation.
    ``readings`` must have no missing features and be on the same scale as the forest's thresholds.
    """
    alarms = readings.where(forest.score() > ALARM_THRESHOLD)
    return (
        alarms.select(
            entity_col,
            F.posexplode(forest.contributions()).alias("position", "contribution"),
        )
        .groupBy(entity_col, "position")
        .agg(
            element_at_position(forest.features).alias("feature"),
            F.count("*").alias("alarm_count"),
            F.avg("contribution").alias("mean_contribution"),
        )
        .drop("position")
    )
