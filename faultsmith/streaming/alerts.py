"""Streaming alerts on the message feed, throttled so a persistent anomaly does not flood recipients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultsmith.models.anomaly import AnomalyModel
from faultsmith.models.forest import Forest
from faultsmith.operators.joins import lookup_join
from faultsmith.operators.messages import has_key
from faultsmith.operators.scores import ALARM_THRESHOLD, SCORE
from faultsmith.operators.spacing import number_events_with_min_gap
from faultsmith.schema import KEYS
from faultsmith.session import checkpoint_dataframe
from faultsmith.sources.versioned import VersionedTable
from faultsmith.streaming.runner import StreamJob, start

ALERT_GAP = 10

_ALARM_SCHEMA = f"engine_id long, cycle long, {SCORE} double"
_ALERT_SCHEMA = f"{_ALARM_SCHEMA}, suppressed_cycles long"


class AlertStore:
    """Storage for each engine's alarms (cycles scoring above the threshold) and the alerts raised from them.

    A late-arriving alarm can shift every later alert for its engine, so all alarms must be retained. They are stored
    in a table because per-engine streaming state would accumulate all of a busy engine's alarms in one task.
    """

    def __init__(self, spark: SparkSession, path: str, gap: int = ALERT_GAP):
        self.gap = gap
        self.alarms = VersionedTable(
            spark, f"{path}/alarms", StructType.fromDDL(_ALARM_SCHEMA), KEYS
        )
        self.alerts = VersionedTable(
            spark, f"{path}/table", StructType.fromDDL(_ALERT_SCHEMA), KEYS
        )

    def update(self, changed_alarms: DataFrame) -> None:
        """Upsert new or higher-scoring alarms and recompute alerts from the earliest one they can affect."""
        changes = checkpoint_dataframe(changed_alarms)
        if changes.isEmpty():
            return
        self.alarms.replace(changes)
        if not self.alerts.exists():
            self.alerts.overwrite(self._decide(self.alarms.read()))
            return
        restart_cycles = self._restart_cycles(changes)
        alarms = lookup_join(
            self.alarms.read(near=changes.select("engine_id")),
            restart_cycles,
            ["engine_id"],
        )
        affected_alarms = alarms.where("cycle >= restart")
        self.alerts.replace(
            self._decide(affected_alarms.drop("restart")), keys=affected_alarms
        )

    def _decide(self, alarms: DataFrame) -> DataFrame:
        return number_events_with_min_gap(
            alarms,
            "engine_id",
            "cycle",
            "cycle",
            self.gap,
            "alert_no",
            "suppressed_cycles",
        )

    def _restart_cycles(self, changes: DataFrame) -> DataFrame:
        """Return the cycle from which to recompute each engine's alerts.

        This is the last alert before the first changed alarm, which stays valid but may now suppress more cycles.
        If there is no such alert, start from the first changed alarm.
        """
        first_changes = changes.groupBy("engine_id").agg(
            F.min("cycle").alias("first_change")
        )
        prior_alerts = lookup_join(
            self.alerts.read(near=first_changes), first_changes, ["engine_id"]
        ).where("cycle < first_change")
        last_prior_alerts = prior_alerts.groupBy("engine_id").agg(
            F.max("cycle").alias("standing")
        )
        restart_cycle = F.coalesce("standing", "first_change").alias("restart")
        return first_changes.join(last_prior_alerts, "engine_id", "left").select(
            "engine_id", restart_cycle
        )


def raise_alerts(
    feed: DataFrame,
    model: AnomalyModel | Forest,
    path: str,
    interval: str | None = None,
    gap: int = ALERT_GAP,
) -> StreamJob:
    """Maintain a table with an alert for each alarm at least ``gap`` cycles after the engine's previous alert."""
    # Spark would push a plain score filter below the projection and evaluate the forest twice.
    alarm_score = F.explode(
        F.filter(F.array(model.score()), lambda score: score > ALARM_THRESHOLD)
    ).alias(SCORE)
    alarms = (
        feed.where(has_key())
        .select(*KEYS, alarm_score)
        .groupBy(*KEYS)
        .agg(F.max(SCORE).alias(SCORE))
    )
    store = AlertStore(feed.sparkSession, path, gap)
    writer = alarms.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: store.update(batch_df)
    )
    return StreamJob(
        start(feed.sparkSession, writer, path, interval), store.alerts.read
    )
