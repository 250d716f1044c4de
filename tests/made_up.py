"""Small test tables. All values are synthetic, and the data quality issues are intentional."""

import functools
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faultsmith.catalog import STANDARD_CATALOG
from faultsmith.schema import (
    FEATURES,
    FEED_SCHEMA,
    LABELLED_SCHEMA,
    READING_COLUMNS,
    READING_SCHEMA,
)

EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf]
EDGE_CASE_TEXTS = [
    None,
    "",
    " spike",
    "Spike\t",
    'a "b", c',
    "two\nlines",
    "back\\slash",
    "null",
    "größe",
]
BASE_TIMESTAMP = datetime(2025, 3, 1, tzinfo=UTC)

# Engine 1 spans several cycle blocks, 2 is contiguous, 3 has one row, 4 has large gaps and 5 repeats one cycle.
CYCLES_BY_ENGINE = {
    1: range(1, 20_000, 97),
    2: range(1, 61),
    3: [7],
    4: [-(2**40), -5, 0, 3, 2**50],
    5: [9] * 12,
}
CYCLES_BY_ENGINE |= {-6: range(4080, 4120), 2**62: range(1, 25)}


def make_reading(engine_id: int | None, cycle: int | None, **values) -> dict:
    """Build a reading with unspecified features set to 1.0."""
    return (
        {"engine_id": engine_id, "cycle": cycle} | dict.fromkeys(FEATURES, 1.0) | values
    )


def message(
    message_id: int, engine_id: int | None, cycle: int | None, minute: int = 0, **values
) -> dict:
    timestamps = {
        "recorded_at": BASE_TIMESTAMP,
        "received_at": BASE_TIMESTAMP + timedelta(minutes=minute),
    }
    return make_reading(engine_id, cycle, message_id=message_id, **timestamps | values)


def table(rows: list[dict], schema: StructType = READING_SCHEMA) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: list[dict], schema: StructType = READING_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(table(rows, schema))


def make_random_reading(
    rng: np.random.Generator, engine_id: int | None, cycle: int | None
) -> dict:
    """Generate features around 100. Sensor 16 is constant; for engine 2, sensor 7 is negated and sensor 3 is constant."""
    values = dict(
        zip(FEATURES, rng.normal(100, 12, len(FEATURES)).round(3).tolist()),
        sensor_16=0.1,
    )
    if engine_id == 2:
        values |= {"sensor_7": -values["sensor_7"], "sensor_3": 0.7}
    return make_reading(engine_id, cycle, **values)


def make_fleet_readings(engines: int, cycles: int) -> list[dict]:
    """Generate complete readings for engines numbered from 1, each with the same cycles."""
    rng = np.random.default_rng(engines)
    return [
        make_random_reading(rng, engine + 1, cycle + 1)
        for engine in range(engines)
        for cycle in range(cycles)
    ]


def format_log_line(row: dict) -> str:
    return " ".join(str(row[column]) for column in READING_COLUMNS)


def _random_choice(rng: np.random.Generator, options):
    return options[rng.integers(len(options))]


def _add_duplicate_and_corrupt_rows(
    rng: np.random.Generator, rows: list[dict]
) -> list[dict]:
    """Return the rows plus exact duplicates, copies with one edge-case value, and an all-null row."""
    corrupt_rows = []
    for column, value in rows[0].items():
        edge_cases = {
            float: [*EDGE_CASE_NUMBERS, 0.0, -0.0, 1e9],
            str: EDGE_CASE_TEXTS,
            int: [None, -1, 9],
        }[type(value)]
        replacements = (
            [_random_choice(rng, edge_cases) for _ in range(2)]
            if column in FEATURES
            else edge_cases
        )
        corrupt_rows += [
            _random_choice(rng, rows) | {column: replacement}
            for replacement in replacements
        ]
    return (
        rows + corrupt_rows + corrupt_rows[::9] + rows[::40] + [dict.fromkeys(rows[0])]
    )


def _make_labelled_readings(
    rng: np.random.Generator, healthy_rows: list[dict]
) -> list[dict]:
    rows = []
    for fault in STANDARD_CATALOG:
        labels = {
            "fault_label": fault.label,
            "fault_type": fault.fault_type,
            "fault_target": fault.target,
        }
        for row in healthy_rows:
            overrides = (
                {sensor: row[sensor] + 5 for sensor in fault.sensors}
                if rng.random() < 0.3
                else {}
            )
            if rng.random() < 0.97 and (row["engine_id"], fault.label) not in (
                (2, 3),
                (4, 0),
            ):
                rows.append(
                    row
                    | overrides
                    | labels
                    | {"anomaly_score": round(rng.normal(0, 3)) / 64}
                )
    return _add_duplicate_and_corrupt_rows(rng, rows)


def _make_feed_messages(rng: np.random.Generator, telemetry: list[dict]) -> list[dict]:
    messages = []
    for i, reading in enumerate(telemetry[::2] + telemetry[::6]):
        cycle = reading["cycle"] if i % 3 else int(rng.integers(4070, 4130))
        recorded_at = BASE_TIMESTAMP + timedelta(hours=int(rng.integers(-30, 60)))
        timestamps = {
            "recorded_at": recorded_at if i % 19 else None,
            "received_at": recorded_at
            + timedelta(hours=_random_choice(rng, [0, 1, 1, 90]), microseconds=i % 2),
        }
        overrides = (
            {_random_choice(rng, FEATURES): _random_choice(rng, EDGE_CASE_NUMBERS)}
            if i % 7 == 0
            else {}
        )
        messages.append(
            make_random_reading(rng, reading["engine_id"], cycle)
            | timestamps
            | overrides
            | {"message_id": -i}
        )
    return messages + messages[::5] + messages[::10]


def _make_lines_table(files: dict[str, list[str]]) -> pa.Table:
    rows = [
        (file_name, 3 * i - 4, line)
        for file_name, lines in files.items()
        for i, line in enumerate(lines)
    ]
    return pa.table(list(zip(*rows)), names=["file_name", "line_no", "line_text"])


def _make_raw_lines_table(healthy_rows: list[dict]) -> pa.Table:
    valid_lines = [format_log_line(row) for row in healthy_rows]
    tokens = "NaN nan NA null NAN inf Infinity 1d 0x1F 1e999 1e-999 .5 5. +1E+3 . - 1e 1,5 1_0".split()
    tokens += ["６", "1\xa02", "1\x85"]
    edge_cases = [
        "",
        " \t\r",
        "7",
        "x",
        "7 x",
        "1.0 2",
        "+7\t-0\x0b3\x0c4\r",
        f"{2**63 - 1} {-(2**63)}",
        f"{2**63} 1",
    ]
    edge_cases += [f"8 1 2.5 {token} 3" for token in tokens] + [
        f"8 2 {token}" for token in tokens
    ]
    edge_cases += [
        valid_lines[0] + " 1",
        "1 " * 20_000,
        "8 3 " + "9" * 400,
        "0" * 30 + "8 4",
        " ".join(READING_COLUMNS),
    ]
    return _make_lines_table(
        {
            "a/one.txt": valid_lines[::2] + edge_cases,
            "b/ü 100%+.txt": valid_lines[1::2] + valid_lines[:3],
            "_blank": [""],
        }
    )


def _make_csv_lines_table() -> pa.Table:
    remark = '"' + 'long, ""quoted"" ' * 3000 + '"'
    header = 'cycle,remark,"engine_id",sensor_1,fault_type,cycle'
    records = [
        f"1,{remark},2,3.5,Spike ,x",
        '"2",,"+3","1e2","a,""b""",',
        "3",
        "",
        header,
        " ",
        "4,,5,6,a,b,c",
    ]
    records += [
        'NA,"",null,"NaN","nan"',
        "1.5,,1",
        "5,,6, 7",
        f"{2**63},,1",
        "6,,7,1e999",
        ",,,,,",
        "3",
        "7,,8,9\r",
    ]
    plain_lines = [
        "anomaly_score,fault_label,fault_target,big",
        f"1,2,none,{2**63}",
        "-.5,3,none\r",
    ]
    return _make_lines_table(
        {
            "x/odd.csv": [header, *records],
            "plain.csv": plain_lines,
            "header only.csv": ["engine_id,,Cycle"],
        }
    )


def _plans(rng: np.random.Generator) -> dict[str, pa.Table]:
    def sample_columns(n_rows: int, **options) -> dict[str, list]:
        return {
            column: [_random_choice(rng, values) for _ in range(n_rows)]
            for column, values in options.items()
        }

    engines = [*CYCLES_BY_ENGINE, 1, 1, 99]
    rates = [0.0021, -0.013, 0.031, 0.0, None, math.nan, math.inf]
    faults = sample_columns(
        90,
        engine_id=engines,
        fault_label=[1, 2, 5, 7],
        onset=[0, 0, 3, 20, 150, -1, None],
        rate=rates,
    )
    starts = [*range(-2, 210), *range(4060, 4130), *range(4), 8191, 8192, 2**45, None]
    durations = [1, 2, 3] * 12 + [0, 25, 9000, None]
    magnitudes = [3.5, -2.0, 4.25, 5.0, None, math.nan]
    spikes = sample_columns(
        600,
        engine_id=engines,
        start_index=starts,
        duration=durations,
        magnitude=magnitudes,
    )
    return {
        "fault_plans": pa.table({"plan_id": rng.permutation(90), **faults}),
        "spike_plans": pa.table({"spike_id": rng.permutation(600), **spikes}),
    }


def _make_forest_table() -> pa.Table:
    """Build a single-leaf tree, a tree with a missing child and incomplete nodes, and a skewed tree of depth 12."""
    nodes = [
        (1, 1, None, None, 256),
        (2, 1, "sensor_2", 100.0, 256),
        (2, 3, "sensor_4", None, 40),
    ]
    nodes += [(2, 6, None, None, 1), (2, 40, None, None, 2), (3, 2**12, None, 1.0, 2)]
    nodes += [(3, 2**depth, FEATURES[depth], 118.0, 250 - depth) for depth in range(12)]
    return pa.table(
        list(zip(*nodes)),
        names=["tree_id", "node_no", "feature", "threshold", "sample_rows"],
    )


@functools.cache
def awkward_tables() -> dict[str, pa.Table]:
    """Build a small version of every table, covering nulls, NaNs, duplicates, ties and extreme keys."""
    rng = np.random.default_rng(7)
    healthy_rows = [
        make_random_reading(rng, engine, cycle)
        for engine, cycles in CYCLES_BY_ENGINE.items()
        for cycle in cycles
    ]
    telemetry = _add_duplicate_and_corrupt_rows(rng, healthy_rows) + [
        make_reading(8, None),
        make_reading(10, 1, sensor_20=None),
    ]
    engine_lists = {
        "train": [1, 1, 2, 77, None],
        "test": [2, -6, -6],
        "Test ": [3],
        "watch": [1, 1, 4, 88, None],
    }
    engine_list_rows = [
        (engine, list_name)
        for list_name, engines in engine_lists.items()
        for engine in engines
    ]
    catalog_rows = [
        (fault.label, fault.fault_type, fault.target) for fault in STANDARD_CATALOG
    ]
    return {
        "telemetry": table(telemetry),
        "telemetry_feed": table(_make_feed_messages(rng, telemetry), FEED_SCHEMA),
        "labelled_readings": table(
            _make_labelled_readings(rng, healthy_rows), LABELLED_SCHEMA
        ),
        "baseline_readings": table(_add_duplicate_and_corrupt_rows(rng, healthy_rows)),
        "raw_lines": _make_raw_lines_table(healthy_rows),
        "csv_lines": _make_csv_lines_table(),
        "engine_lists": pa.table(
            list(zip(*engine_list_rows)), names=["engine_id", "list_name"]
        ),
        "fault_catalog": pa.table(
            list(zip(*catalog_rows)),
            names=["fault_label", "fault_type", "fault_target"],
        ),
        "forest_nodes": _make_forest_table(),
        **_plans(rng),
    }


def shuffle_and_split(arrow_table: pa.Table, n_parts: int) -> list[pa.Table]:
    return [
        arrow_table.take(indices)
        for indices in np.array_split(
            np.random.default_rng(n_parts).permutation(len(arrow_table)), n_parts
        )
    ]


def write_tables(tables: dict[str, pa.Table], output_dir: Path, files: int = 1) -> str:
    for name, arrow_table in tables.items():
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        for i, part in enumerate(shuffle_and_split(arrow_table, files)):
            pq.write_table(part, output_dir / f"{name}.parquet" / f"{i}.parquet")
    return str(output_dir)
