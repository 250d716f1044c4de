"""Feature standardisation using statistics fixed at fit time."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultsmith.functions import moments
from faultsmith.functions.values import finite_or_null
from faultsmith.operators.reshape import melt
from faultsmith.schema import FEATURES
from faultsmith.session import create_small_dataframe

SCALER_SCHEMA = "feature string, feature_no long, row_count long, mean_value double, scale_value double, is_constant boolean"


@dataclass(frozen=True)
class Scaler:
    """Per-feature means and scales; all None if fitted on an empty DataFrame.

    Unlike MLlib's ``StandardScaler``, this divides by the population standard deviation and gives constant
    features a scale of 1. If a sensor was constant in training, offsets from that value are therefore preserved.
    """

    features: tuple[str, ...]
    row_count: int
    means: tuple[float | None, ...]
    scales: tuple[float | None, ...]
    constant: tuple[bool | None, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str] = FEATURES) -> "Scaler":
        """Fit the scaler in a single pass. ``df`` must contain only complete rows."""
        feature_stats = (
            melt(df, [], features)
            .groupBy("position")
            .agg(
                F.count("*"),
                moments.mean("value"),
                moments.scale("value"),
                moments.is_constant("value"),
            )
        )
        empty_stats = [
            (position, 0, None, None, None) for position in range(len(features))
        ]
        _, counts, means, scales, constant = zip(
            *(sorted(feature_stats.collect()) or empty_stats)
        )
        return cls(tuple(features), counts[0], means, scales, constant)

    @classmethod
    def from_table(cls, table: DataFrame) -> "Scaler":
        """Load a scaler from the output of ``to_table``."""
        columns = (
            "feature_no",
            "feature",
            "row_count",
            "mean_value",
            "scale_value",
            "is_constant",
        )
        _, features, counts, means, scales, constant = zip(
            *sorted(table.select(*columns).collect())
        )
        return cls(features, counts[0], means, scales, constant)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the fitted statistics with one row per feature."""
        entries = enumerate(
            zip(self.features, self.means, self.scales, self.constant), start=1
        )
        rows = [
            (feature, feature_no, self.row_count, *stats)
            for feature_no, (feature, *stats) in entries
        ]
        return create_small_dataframe(spark, rows, SCALER_SCHEMA)

    def columns(self) -> dict[str, Column]:
        """Map each feature name to its standardised column. Non-finite values become null."""
        return {
            feature: self.standardise(feature, finite_or_null(feature))
            for feature in self.features
        }

    def standardise(self, feature: str, value: Column) -> Column:
        """Standardise ``value`` using the mean and scale of ``feature``."""
        position = self.features.index(feature)
        return (value - self.means[position]) / self.scales[position]

    def vector(self) -> Column:
        """Return the standardised features as an array column."""
        return F.array(*self.columns().values())

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with their standardised values."""
        return df.withColumns(self.columns())
