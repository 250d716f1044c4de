"""Incremental refresh of a stored labelled dataset from new and corrected readings."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultsmith.config import STANDARD_RECIPE, Recipe
from faultsmith.models.anomaly import AnomalyModel
from faultsmith.operators.messages import has_key
from faultsmith.operators.quantiles import compute_exact_quantiles
from faultsmith.parallelism import run_concurrently
from faultsmith.plans.build import check_classes, fit_model, inject_faults
from faultsmith.plans.upsert import ReadingStore
from faultsmith.schema import LABELLED_SCHEMA
from faultsmith.sources.staging import scratch_tables
from faultsmith.sources.storage import Journal
from faultsmith.sources.versioned import VersionedTable


class DatasetStore:
    """A directory holding the readings, the model fitted on the initial load, and the labelled table.

    Random draws are keyed by engine, so rebuilding a single engine gives the same result as a full build
    with the same model.
    """

    def __init__(
        self, spark: SparkSession, path: str, recipe: Recipe = STANDARD_RECIPE
    ):
        self.spark = spark
        self.path = path
        self.recipe = recipe
        self.readings = ReadingStore(spark, path)
        self.labelled = VersionedTable(
            spark, f"{path}/labelled", LABELLED_SCHEMA, ["engine_id"], partitioned=False
        )
        self.pending = VersionedTable(
            spark, f"{path}/pending", LABELLED_SCHEMA[:1], ["engine_id"]
        )
        self._recipes = Journal(spark, f"{path}/recipe")

    def create(self, readings: DataFrame) -> None:
        """Store the readings, fit and save the model, and publish the initial labelled table."""
        if self.labelled.exists():
            raise FileExistsError(f"{self.path} already holds a data set")
        model, labelled, _ = run_concurrently(
            self.spark,
            lambda: fit_model(readings, self.recipe),
            lambda: inject_faults(readings, self.recipe),
            lambda: self.readings.create(readings),
        )
        model.save(self.spark, f"{self.path}/model")
        self._recipes.append({"recipe": repr(self.recipe)})
        self._score_and_store(labelled, readings, model, self.labelled.overwrite)

    def refresh(self, feed: DataFrame) -> DataFrame:
        """Upsert the feed, then rebuild, validate and publish all classes for its engines. Returns those engines.

        The feed's engines are marked pending before their readings change and remain pending until they are
        published. The next refresh therefore also completes an interrupted one, regardless of its own feed.
        """
        if self._recipes.latest() != {"recipe": repr(self.recipe)}:
            raise ValueError(
                f"{self.path} holds no data set that was made with this recipe"
            )
        model = AnomalyModel.load(self.spark, f"{self.path}/model")
        self.pending.replace(feed.where(has_key()).select("engine_id").distinct())
        self.readings.merge(feed)
        engines = self.pending.read()
        with scratch_tables(self.spark) as stage:
            histories = stage(self.readings.histories(engines))
            labelled = inject_faults(histories, self.recipe)
            write_fn = partial(self.labelled.replace, keys=engines)
            self._score_and_store(labelled, histories, model, write_fn)
        self.pending.overwrite(engines.limit(0))
        return engines

    def summary(self, rebuilt_engines: DataFrame) -> DataFrame:
        """Return the row count, last cycle, median score and ``rebuilt`` flag per engine and class."""
        labelled = self.labelled.read()
        keys = ["engine_id", "fault_label"]
        return (
            compute_exact_quantiles(
                labelled, keys, "anomaly_score", {"median_score": 0.5}
            )
            .join(labelled.groupBy(*keys).agg(F.max("cycle").alias("last_cycle")), keys)
            .join(
                rebuilt_engines.withColumn("rebuilt", F.lit(True)), "engine_id", "left"
            )
            .fillna({"rebuilt": False})
            .select(
                *keys,
                F.col("value_count").alias("row_count"),
                "last_cycle",
                "rebuilt",
                "median_score",
            )
        )

    def _score_and_store(
        self,
        labelled: DataFrame,
        readings: DataFrame,
        model: AnomalyModel,
        write_fn: Callable,
    ) -> None:
        """Score and write the rows once, then validate the written files and publish them only if they pass."""
        check = partial(
            check_classes,
            readings=readings,
            model=model,
            recipe=self.recipe,
            work_path=self.path,
        )
        write_fn(labelled.withColumn("anomaly_score", model.score()), check=check)
