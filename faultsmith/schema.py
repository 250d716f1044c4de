"""Column groups and table schemas."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

KEYS = ("engine_id", "cycle")
SETTINGS = tuple(f"op_setting_{number}" for number in range(1, 4))
SENSORS = tuple(f"sensor_{number}" for number in range(1, 22))
FEATURES = SETTINGS + SENSORS
READING_COLUMNS = KEYS + FEATURES
LABELLED_ORDER = (*KEYS, "fault_label")

HEALTHY_LABEL = 0
DEFAULT_SEED = 42


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


READING_SCHEMA = StructType(
    _fields(LongType(), *KEYS) + _fields(DoubleType(), *FEATURES)
)

LABELLED_SCHEMA = StructType(
    READING_SCHEMA.fields
    + _fields(DoubleType(), "anomaly_score")
    + _fields(LongType(), "fault_label")
    + _fields(StringType(), "fault_type", "fault_target")
)

FEED_SCHEMA = StructType(
    _fields(LongType(), "message_id")
    + _fields(TimestampType(), "recorded_at", "received_at")
    + READING_SCHEMA.fields
)
