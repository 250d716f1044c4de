"""Operating regimes: k-means clusters of the standardised operating settings.

Regimes are compact and highly imbalanced, so poor initialisation can permanently merge two of them. Centres are
therefore initialised from a weighted grid summary of all rows, in which even a rare regime has its own cell.
Lloyd's algorithm then runs on the full data, one aggregation per iteration, until the centres converge.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultsmith.functions import moments
from faultsmith.functions.values import quoted
from faultsmith.models.scaler import Scaler
from faultsmith.schema import DEFAULT_SEED, SETTINGS
from faultsmith.session import checkpoint_dataframe, create_small_dataframe

DEFAULT_REGIMES = 6
TOLERANCE = 2e-5
MAX_GRID_CELLS = 2048
GRID_WIDTHS = tuple(4.0**exponent for exponent in range(-8, 3))
RESTARTS = 12
STEPS_PER_RESTART = 20


@dataclass(frozen=True)
class Regimes:
    """Cluster centres in standardised units, sorted ascending, with the number of rows assigned to each."""

    scaler: Scaler
    centres: tuple[tuple[float, ...], ...]
    row_counts: tuple[int, ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        settings: Sequence[str] = SETTINGS,
        regime_count: int = DEFAULT_REGIMES,
        seed: int = DEFAULT_SEED,
    ) -> "Regimes":
        """Cluster complete rows into ``regime_count`` regimes, or one per distinct point if there are fewer."""
        scaler = Scaler.fit(df, settings)
        if not scaler.row_count:
            return cls(scaler, (), ())
        points = checkpoint_dataframe(
            scaler.transform(df.groupBy(*settings).agg(F.count("*").alias("_weight")))
        )
        centres = _initialise_centres(
            *_grid_summary(points, settings), regime_count, seed
        )
        while True:
            sizes, means, farthest_point = _lloyd_step(points, settings, centres)
            if len(means) < regime_count and farthest_point:
                means.append(farthest_point)
            elif (
                len(means) == len(centres)
                and np.abs(np.subtract(means, centres)).max() <= TOLERANCE
            ):
                return cls(scaler, tuple(centres), tuple(sizes))
            centres = sorted(means)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the nearest ``regime``, numbered from 1, and the standardised ``distance`` to its centre."""
        scaled_cols = {
            f"_scaled_{name}": value for name, value in self.scaler.columns().items()
        }
        return _assign_nearest_centre(
            df.withColumns(scaled_cols), list(scaled_cols), self.centres
        ).drop(*scaled_cols)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per regime with its centre in the original units and its row count."""
        rows = [
            (
                regime,
                *(np.multiply(centre, self.scaler.scales) + self.scaler.means),
                row_count,
            )
            for regime, (centre, row_count) in enumerate(
                zip(self.centres, self.row_counts), start=1
            )
        ]
        centre_schema = ", ".join(
            f"{quoted(name)} double" for name in self.scaler.features
        )
        return create_small_dataframe(
            spark, rows, f"regime long, {centre_schema}, row_count long"
        )


def _assign_nearest_centre(
    points: DataFrame, features: Sequence[str], centres: Sequence[Sequence[float]]
) -> DataFrame:
    def squared_distance(centre: Sequence[float]) -> Column:
        deltas = [
            f"({quoted(feature)} - double('{value!r}'))"
            for feature, value in zip(features, centre)
        ]
        return F.expr(" + ".join(f"{delta} * {delta}" for delta in deltas))

    min_sq_distance = F.array_min("_squares")
    return (
        points.withColumn(
            "_squares", F.array(*map(squared_distance, centres)).cast("array<double>")
        )
        .withColumns(
            {
                "regime": F.array_position("_squares", min_sq_distance),
                "distance": F.sqrt(min_sq_distance),
            }
        )
        .drop("_squares")
    )


def _centroid(features: Sequence[str]) -> Column:
    def weighted_mean(feature: str) -> Column:
        mean = F.sum(F.col(feature) * F.col("_weight")) / F.sum("_weight")
        return F.when(moments.is_constant(feature), F.min(feature)).otherwise(mean)

    return F.array(*map(weighted_mean, features))


def _lloyd_step(
    points: DataFrame, features: Sequence[str], centres: list[tuple]
) -> tuple[list, list, tuple | None]:
    """Return the sizes and means of the non-empty clusters, and the point farthest from its centre.

    The farthest point is None if every point coincides with its centre.
    """
    clusters = sorted(
        _assign_nearest_centre(points, features, centres)
        .groupBy("regime")
        .agg(
            F.sum("_weight"), _centroid(features), F.max(F.array("distance", *features))
        )
        .collect()
    )
    _, sizes, means, farthest_per_cluster = zip(*clusters)
    distance, *farthest_point = max(farthest_per_cluster)
    return (
        list(sizes),
        list(map(tuple, means)),
        tuple(farthest_point) if distance > 0 else None,
    )


def _grid_summary(
    points: DataFrame, features: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroids and weights of the non-empty cells in the finest grid within the cell limit."""

    def hash_cell(width: float) -> Column:
        return F.expr(
            f"xxhash64({', '.join(f'rint({quoted(feature)} / double({width}))' for feature in features)})"
        )

    cells_by_level = points.select(
        F.posexplode(F.array(*map(hash_cell, GRID_WIDTHS))).alias("level", "cell")
    )
    cell_counts = (
        cells_by_level.groupBy("level").agg(F.approx_count_distinct("cell")).collect()
    )
    level = min(
        (level for level, cells in cell_counts if cells <= MAX_GRID_CELLS), default=-1
    )
    # The counts are approximate, so keep coarsening the grid until the collected cells are not truncated.
    width, cells = GRID_WIDTHS[level], None
    while cells is None or len(cells) > 2 * MAX_GRID_CELLS:
        grid = points.groupBy(hash_cell(width).alias("cell")).agg(
            _centroid(features), F.sum("_weight").alias("weight")
        )
        width, cells = 4 * width, grid.orderBy(F.desc("weight"), "cell").take(
            2 * MAX_GRID_CELLS + 1
        )
    _, centroids, weights = zip(*cells)
    return np.array(centroids), np.array(weights, dtype=float)


def _initialise_centres(
    cells: np.ndarray, weights: np.ndarray, regime_count: int, seed: int
) -> list[tuple]:
    """Return the best centres from several k-means++ runs (Arthur and Vassilvitskii, SODA 2007) on the grid summary."""
    rng = np.random.default_rng(seed)

    def sq_distances(centres: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centres) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centre_indices, sampling_weights = [], weights
        while len(centre_indices) < regime_count and sampling_weights.sum() > 0:
            centre_indices.append(
                rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())
            )
            sampling_weights = weights * sq_distances(cells[centre_indices]).min(axis=1)
        centres, labels = cells[centre_indices], None
        for _ in range(STEPS_PER_RESTART):
            previous_labels = labels
            labels = sq_distances(centres).argmin(axis=1)
            if np.array_equal(previous_labels, labels):
                break
            for cluster in np.unique(labels):
                centres[cluster] = np.average(
                    cells[labels == cluster], 0, weights[labels == cluster]
                )
        return centres

    best = min(
        (run_kmeans() for _ in range(RESTARTS)),
        key=lambda centres: weights @ sq_distances(centres).min(axis=1),
    )
    return sorted(map(tuple, best.tolist()))
