"""Fault onsets and magnitudes, read from stored plans or sampled at random."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultsmith.functions.draws import integer_below, uniform
from faultsmith.functions.values import is_finite
from faultsmith.operators.ordering import SEGMENT, add_row_index

MIN_ROWS_PER_DRAW_SEGMENT = 4096


@dataclass(frozen=True)
class FaultSettings:
    """Sampling ranges for random faults, and limits that apply to all faults."""

    # Default fault magnitudes.
    drift_rate: tuple[float, float] = (0.001, 0.003)  # relative growth per row
    drift_band: tuple[float, float] = (0.9, 1.1)  # multiples of the engine's mean
    bias_share: tuple[float, float] = (0.01, 0.02)  # fractions of the engine's mean
    noise_growth: tuple[float, float] = (
        1.0,
        3.0,
    )  # standard deviations on the first and last row
    spike_share: float = 0.05  # fraction of rows sampled as candidates
    spike_gap: int = 10  # minimum rows between spikes
    spike_max_rows: int = 3
    spike_height: tuple[float, float] = (3.0, 5.0)  # standard deviations
    coupled_rate: tuple[float, float] = (0.001, 0.0025)  # relative growth per row


STANDARD_SETTINGS = FaultSettings()


def get_latest_plans(plans: DataFrame, *labels: int) -> DataFrame:
    """Return the ``onset`` and ``rate`` of the latest valid plan revision per engine and label."""
    valid_plans = plans.where(
        F.col("fault_label").isin(*labels) & (F.col("onset") >= 0) & is_finite("rate")
    )
    return valid_plans.groupBy("engine_id", "fault_label").agg(
        F.max_by("onset", "plan_id").alias("onset"),
        F.max_by("rate", "plan_id").alias("rate"),
    )


def random_plan(
    label: int, rates: tuple[float, float], seed: int, entity_col: str = "engine_id"
) -> dict[str, Column]:
    """Return uniformly sampled ``onset`` row and ``rate`` columns per engine. Requires the engine's ``row_count``."""
    return {
        "onset": integer_below(
            F.col("row_count"), seed, f"fault {label}/onset", entity_col
        ),
        "rate": uniform(seed, f"fault {label}/rate", entity_col, between=rates),
    }


def draw_plans(
    engine_row_counts: DataFrame,
    rates_by_label: Mapping[int, tuple[float, float]],
    seed: int,
) -> DataFrame:
    """Generate a ``random_plan`` per engine and label from a table of ``engine_id`` and ``row_count``."""
    plans = [
        F.struct(
            F.lit(label).cast("long").alias("fault_label"),
            "row_count",
            *[
                column.alias(name)
                for name, column in random_plan(label, rates, seed).items()
            ],
        )
        for label, rates in rates_by_label.items()
    ]
    return engine_row_counts.select("engine_id", F.inline(F.array(*plans)))


def sample_per_engine(
    df: DataFrame, fraction: float, seed: int, salt: str, entity_col: str = "engine_id"
) -> DataFrame:
    """Sample exactly ``max(1, floor(fraction * row_count))`` rows per engine, without replacement.

    ``df`` must have ``row_index`` and ``row_count``. The rows with the lowest random draws are selected. Draws are
    uniform, so equal-width ranges form balanced segments, letting many tasks rank a long history in parallel.
    """
    row_count = F.col("row_count")
    segment_count = F.ceil(
        row_count / F.greatest(F.sqrt(row_count), F.lit(MIN_ROWS_PER_DRAW_SEGMENT))
    )
    draws = df.withColumn("_draw", uniform(seed, salt, entity_col, "row_index"))
    draws = draws.withColumn(SEGMENT, F.floor(F.col("_draw") * segment_count))
    return (
        add_row_index(draws, [entity_col], ["_draw", "row_index"], "_rank", "_ranked")
        .where(F.col("_rank") < F.greatest(F.floor(row_count * fraction), F.lit(1)))
        .drop("_draw", "_rank", "_ranked")
    )


def draw_spikes(
    df: DataFrame,
    label: int,
    seed: int,
    settings: FaultSettings = STANDARD_SETTINGS,
    entity_col: str = "engine_id",
) -> DataFrame:
    """Sample spike candidates with a random ``duration`` and ``magnitude``. Minimum spacing is not enforced here."""
    key_cols = (entity_col, "row_index")
    salt = f"fault {label}"
    return sample_per_engine(
        df, settings.spike_share, seed, f"{salt}/place", entity_col
    ).withColumns(
        {
            "duration": 1
            + integer_below(
                settings.spike_max_rows, seed, f"{salt}/duration", *key_cols
            ),
            "magnitude": uniform(
                seed, f"{salt}/magnitude", *key_cols, between=settings.spike_height
            ),
        }
    )
