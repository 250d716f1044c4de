"""A supervised baseline for binary fault detection and multiclass fault classification.

The operating regime affects every sensor far more than a fault does, so each reading is first converted to
a residual from the healthy mean of its regime. An MLlib random forest is trained on those residuals.
"""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultsmith.models.regimes import Regimes
from faultsmith.operators.labelling import is_healthy
from faultsmith.operators.reshape import melt
from faultsmith.schema import DEFAULT_SEED, FEATURES, SENSORS
from faultsmith.session import checkpoint_dataframe

TREES = 12
MAX_DEPTH = 9
MAX_BINS = 64
MIN_ROWS_PER_LEAF = 10
FEATURE_FRACTION_PER_SPLIT = "0.5"

MIN_TRAINING_PARTITIONS = 8
ROWS_PER_TRAINING_PARTITION = 500_000


@dataclass(frozen=True)
class FaultClassifier:
    """Predicts class probabilities from the 24 features alone. They are null if the training set was empty."""

    regimes: Regimes
    baselines: Sequence[Sequence[float]]
    forest: RandomForestClassificationModel | None

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        target: Column,
        num_classes: int,
        seed: int = DEFAULT_SEED,
    ) -> "FaultClassifier":
        """Fit on labelled rows with no missing features. ``target`` ranges from 0 to ``num_classes - 1``."""
        regimes = Regimes.fit(train_df, seed=seed)
        if not regimes.centres:
            return cls(regimes, (), None)
        baselines = _healthy_means(regimes.assign(train_df))

        # MLlib samples per partition, so repartition and sort by row content to make the model independent
        # of the input layout. Duplicate rows are collapsed into a single weighted row.
        num_partitions = max(
            MIN_TRAINING_PARTITIONS,
            math.ceil(sum(regimes.row_counts) / ROWS_PER_TRAINING_PARTITION),
        )
        examples = (
            train_df.groupBy(*FEATURES, target.cast("double").alias("_target"))
            .agg(F.count("*").alias("_copies"))
            .repartition(num_partitions, *FEATURES)
            .sortWithinPartitions(*FEATURES, "_target")
        )
        label = F.col("_target").alias(
            "_target",
            metadata={"ml_attr": {"type": "nominal", "num_vals": num_classes}},
        )
        estimator = RandomForestClassifier(
            featuresCol="_inputs",
            labelCol="_target",
            weightCol="_copies",
            probabilityCol="probabilities",
            numTrees=TREES,
            maxDepth=MAX_DEPTH,
            maxBins=MAX_BINS,
            minInstancesPerNode=MIN_ROWS_PER_LEAF,
            featureSubsetStrategy=FEATURE_FRACTION_PER_SPLIT,
            seed=seed,
        )
        inputs = _with_feature_vector(examples, regimes, baselines).select(
            "_inputs", label, "_copies"
        )
        forest = (
            estimator.fit(checkpoint_dataframe(inputs))
            .setPredictionCol("")
            .setRawPredictionCol("")
        )
        return cls(regimes, baselines, forest)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``probabilities``, an array with one entry per class. ``df`` must have no missing features."""
        if self.forest is None:
            return df.withColumn("probabilities", F.lit(None).cast("array<double>"))
        predictions = self.forest.transform(
            _with_feature_vector(df, self.regimes, self.baselines)
        )
        return predictions.select(
            *df.columns, vector_to_array(F.col("probabilities")).alias("probabilities")
        )


def _healthy_means(df: DataFrame) -> list[list[float]]:
    """Return the mean of the healthy rows per regime and sensor, falling back to all rows if a regime has none."""
    long_df = melt(df, ["regime", is_healthy().alias("healthy")], SENSORS)
    mean = F.coalesce(F.avg(F.when(F.col("healthy"), F.col("value"))), F.avg("value"))
    # Cast to single precision to drop the low-order digits, which depend on summation order.
    means = sorted(
        long_df.groupBy("regime", "position")
        .agg(mean.cast("float").alias("mean"))
        .collect()
    )
    return [
        [row.mean for row in regime_rows]
        for regime_rows in itertools.batched(means, len(SENSORS))
    ]


def _with_feature_vector(
    df: DataFrame, regimes: Regimes, baselines: Sequence[Sequence[float]]
) -> DataFrame:
    by_regime = F.array(*[F.lit(list(means)) for means in baselines])
    residuals = F.zip_with(
        F.array(*SENSORS),
        F.get(by_regime, F.col("regime") - 1),
        lambda value, mean: value - mean,
    )
    features = F.array_prepend(residuals, F.col("regime").cast("double"))
    return regimes.assign(df).withColumn("_inputs", array_to_vector(features))


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count rows by true and predicted label. ``class_share`` on the diagonal is the recall of that class."""
    counts = predictions.groupBy("fault_label", "predicted_label").agg(
        F.count("*").alias("row_count")
    )
    class_total = F.sum("row_count").over(Window.partitionBy("fault_label"))
    return counts.withColumn("class_share", F.col("row_count") / class_total)


def recall_by_class(confusion_df: DataFrame) -> DataFrame:
    """Compute per-class recall from the output of ``confusion_matrix``."""
    diagonal = F.when(
        F.col("fault_label") == F.col("predicted_label"), F.col("class_share")
    ).otherwise(0.0)
    return confusion_df.groupBy("fault_label").agg(
        F.sum("row_count").alias("row_count"), F.sum(diagonal).alias("recall")
    )
