"""Fault class definitions for labelled datasets."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_TARGET = "none"
TARGET_SEPARATOR = "|"
MAX_CLASSES = 100


@dataclass(frozen=True)
class FaultClass:
    """A class label with its fault type and affected sensors."""

    label: int
    fault_type: str
    sensors: tuple[str, ...] = ()

    @classmethod
    def from_target(cls, label: int, fault_type: str, target: str) -> "FaultClass":
        """Create a fault class, parsing its sensors from a ``fault_target`` string such as ``sensor_2|sensor_7``."""
        return cls(
            label,
            fault_type,
            () if target == NO_TARGET else tuple(target.split(TARGET_SEPARATOR)),
        )

    @property
    def target(self) -> str:
        return TARGET_SEPARATOR.join(self.sensors) or NO_TARGET

    def label_columns(self) -> list[Column]:
        """Return the three literal columns that label a row with this class."""
        return [
            F.lit(self.label).cast("long").alias("fault_label"),
            F.lit(self.fault_type).alias("fault_type"),
            F.lit(self.target).alias("fault_target"),
        ]


# The six standard classes: label, name and affected sensors.
HEALTHY = FaultClass(0, "healthy")
GRADUAL_DRIFT = FaultClass(1, "gradual_drift", ("sensor_2", "sensor_7"))
BIAS_SHIFT = FaultClass(2, "bias_shift", ("sensor_4", "sensor_8"))
NOISE_INCREASE = FaultClass(3, "noise_increase", ("sensor_3",))
SPIKE = FaultClass(4, "spike", ("sensor_9",))
COUPLED_FAULT = FaultClass(5, "coupled_fault", ("sensor_11", "sensor_12"))

STANDARD_CATALOG = (
    HEALTHY,
    GRADUAL_DRIFT,
    BIAS_SHIFT,
    NOISE_INCREASE,
    SPIKE,
    COUPLED_FAULT,
)


def catalog_from_table(df: DataFrame) -> tuple[FaultClass, ...]:
    """Load fault classes from a DataFrame with ``fault_label``, ``fault_type`` and ``fault_target`` columns."""
    rows = df.select("fault_label", "fault_type", "fault_target").take(MAX_CLASSES + 1)
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"a fault catalog holds at most {MAX_CLASSES} classes")
    return tuple(FaultClass.from_target(*row) for row in sorted(rows))
