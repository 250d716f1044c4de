"""The anomaly model: a scaler and an isolation forest, fitted on healthy readings and then frozen."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from faultsmith.models.forest import Forest, collect_nodes
from faultsmith.models.forest_fit import DEFAULT_SAMPLE_SIZE, DEFAULT_TREES, fit_forest
from faultsmith.models.scaler import SCALER_SCHEMA, Scaler
from faultsmith.parallelism import run_concurrently
from faultsmith.schema import DEFAULT_SEED, FEATURES
from faultsmith.sources.tables import write_parquet


@dataclass(frozen=True)
class AnomalyModel:
    """An isolation forest and its feature scaler. Split thresholds are in scaled units."""

    scaler: Scaler
    forest: Forest

    @classmethod
    def fit(
        cls,
        healthy_df: DataFrame,
        features: Sequence[str] = FEATURES,
        trees: int = DEFAULT_TREES,
        sample_size: int = DEFAULT_SAMPLE_SIZE,
        seed: int = DEFAULT_SEED,
    ) -> "AnomalyModel":
        """Fit on healthy rows with no missing features. With fewer than two rows, every score is null."""
        scaler = Scaler.fit(healthy_df, features)
        return cls._assemble(
            scaler, fit_forest(healthy_df, scaler, trees, sample_size, seed)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AnomalyModel":
        """Load a model written by ``save``."""
        scaler = Scaler.from_table(
            spark.read.schema(SCALER_SCHEMA).parquet(f"{path}/scaler")
        )
        return cls._assemble(scaler, spark.read.parquet(f"{path}/forest"))

    @classmethod
    def _assemble(cls, scaler: Scaler, nodes_df: DataFrame) -> "AnomalyModel":
        nodes = collect_nodes(nodes_df)
        sample_size = pc.max(nodes["sample_rows"]).as_py() or 0
        return cls(
            scaler, Forest(nodes_df.sparkSession, nodes, scaler.features, sample_size)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scaler and the forest as two small Parquet tables."""
        run_concurrently(
            spark,
            lambda: write_parquet(
                self.scaler.to_table(spark).coalesce(1), f"{path}/scaler"
            ),
            lambda: write_parquet(
                spark.createDataFrame(self.forest.nodes).coalesce(1), f"{path}/forest"
            ),
        )

    def score(self) -> Column:
        """Compute a row's anomaly score from its unscaled features; higher is more anomalous."""
        return self.forest.score(self.scaler.vector())

    def variant_scores(self, variants: Sequence[Mapping[str, Column]]) -> Column:
        """Return an array with one ``score`` per variant, each of which overrides some unscaled feature values."""
        scaled_variants = [
            {
                name: self.scaler.standardise(name, variant[name])
                for name in self.scaler.features
                if name in variant
            }
            for variant in variants
        ]
        return self.forest.variant_scores(scaled_variants, self.scaler.vector())
