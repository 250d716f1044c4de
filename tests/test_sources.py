"""Tests for file readers and writers. All file contents are synthetic, including the malformed lines."""

import gzip
import hashlib
import math

import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultsmith.plans.ingest import convert_raw_text, load_csv_exports
from faultsmith.plans.verify import record_manifest
from faultsmith.schema import READING_COLUMNS
from faultsmith.session import create_small_dataframe
from faultsmith.sources import file_hashes, versioned
from faultsmith.sources.csv_tables import (
    read_csv,
    read_csv_by_name,
    read_written_csv,
    filter_well_formed,
    write_csv,
)
from faultsmith.sources.file_hashes import hash_line_files, hash_stored_files
from faultsmith.sources.staging import scratch_tables
from faultsmith.sources.storage import Journal, exists
from tests.comparison import assert_same_rows, read_report
from tests.made_up import EDGE_CASE_TEXTS, format_log_line, make_reading
from tests.settings import session_settings

SPARK_ERRORS = (Py4JJavaError, PySparkException)


def write_files(folder, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def test_raw_log_conversion_writes_readings_rejects_and_column_report(spark, tmp_path):
    files = {
        "day 1/a+b.txt": f"\t{format_log_line(make_reading(1, 1))}  \r\n\n1  2\t3.5 NA 1e2\n# note\n",
        "c.txt.gz": gzip.compress(b"2 1 oops\n2 2"),
    }
    files |= dict.fromkeys(["_b.txt", "day 1/late/.c.txt", "_SUCCESS"], "3 1\n")
    readings = convert_raw_text(
        spark,
        write_files(tmp_path / "my logs", files),
        f"{tmp_path}/out/csv",
        str(tmp_path),
    )
    assert sorted(map(tuple, readings.collect())) == [
        (1, 1, *[1.0] * 24),
        (1, 2, 3.5, None, 100.0, *[None] * 21),
        (2, 2, *[None] * 24),
    ]
    assert tuple(read_report(tmp_path / "out/csv").columns) == READING_COLUMNS
    rejects = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "file_name", "line_text", "reason", "bad_token"
    )
    assert sorted(rejects.collect()) == [
        ("c.txt.gz", "2 1 oops", "bad_number", "oops"),
        ("day 1/a+b.txt", "# note", "bad_key", "#"),
    ]
    assert read_report(tmp_path / "columns").present_count.tolist() == [
        3,
        3,
        2,
        1,
        2,
        *[1] * 21,
    ]
    assert read_report(tmp_path / "skipped_files").file_name.tolist() == [
        "_b.txt",
        "day 1/late/.c.txt",
    ]


def test_csv_exports_use_per_file_headers_across_input_splits(spark, tmp_path):
    files = {
        "long.csv": "engine_id,cycle\n"
        + "".join(f"1,{cycle}\n" for cycle in range(2000))
        + "1,x\n",
        "other/turned.csv": 'fault_type,cycle,remark,engine_id\r\n"a,b",7,,2\r\n1,2,3,4,5\r\n',
    }
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = load_csv_exports(
            spark, write_files(tmp_path / "exports", files), str(tmp_path)
        )
    expected = [(1, cycle, None) for cycle in range(2000)] + [(2, 7, "a,b")]
    assert sorted(df.select("engine_id", "cycle", "fault_type").collect()) == expected
    rejects = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert sorted(rejects) == [("long.csv", "1,x"), ("other/turned.csv", "1,2,3,4,5")]


def test_csv_round_trip_preserves_values_except_nan_and_empty_strings(spark, tmp_path):
    numbers = [
        0.1 + 0.2,
        -0.0,
        5e-324,
        1.7976931348623157e308,
        2e23,
        math.inf,
        -math.inf,
        math.nan,
        None,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        '"',
        '""',
        "a\r\nb",
        "a\rb",
        "end\\",
        "#",
        "NaN",
        "\n",
    ]
    rows = [(-(2**63), number, "x") for number in numbers] + [
        (None, None, text) for text in texts
    ]
    expected = [
        (key, None if number != number else number, text or None)
        for key, number, text in rows
    ]
    schema = "key long, number double, text string"
    write_csv(
        create_small_dataframe(spark, [(0, 0.0, "replaced")], schema), str(tmp_path)
    )
    write_csv(create_small_dataframe(spark, rows, schema), str(tmp_path))
    result = read_written_csv(spark, str(tmp_path), StructType.fromDDL(schema))
    assert_same_rows(result, create_small_dataframe(spark, expected, schema))


def test_write_csv_only_overwrites_previously_written_tables(spark, tmp_path):
    for _ in range(2):
        write_csv(spark.range(3), f"{tmp_path}/run [1] {{a,b}}")
    folder = write_files(tmp_path / "documents", {"notes.txt": "keep me"})
    for path in (folder, f"{folder}/notes.txt", str(tmp_path)):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(3), path)
    assert (tmp_path / "documents/notes.txt").read_text() == "keep me"


def test_csv_from_pandas_is_read_with_inferred_types(spark, tmp_path):
    pd.DataFrame({"a": [1, 2], "b": [math.nan, -math.inf], "c": ['x"y', "z"]}).to_csv(
        tmp_path / "t.csv", index=False
    )
    df = read_csv(spark, f"{tmp_path}/t.csv")
    assert [dtype for _, dtype in df.dtypes] == ["int", "double", "string"]
    assert df.collect() == [(1, None, 'x"y'), (2, -math.inf, "z")]


@pytest.mark.parametrize(
    "content", ["b,a\n1,2\n", "a,b\n1,two\n"], ids=["columns swapped", "wrong type"]
)
def test_read_csv_raises_on_schema_mismatch(spark, tmp_path, content):
    with pytest.raises(SPARK_ERRORS):
        read_csv(
            spark,
            write_files(tmp_path, {"t.csv": content}),
            StructType.fromDDL("a long, b long"),
        ).collect()


@pytest.mark.parametrize("multiline", [False, True])
def test_columns_are_matched_by_name_and_numbers_parsed_strictly(
    spark, tmp_path, multiline
):
    malformed = [f"x,{token},1,y" for token in ("1d", "7f", "0x1p3", " 1", "1e999")] + [
        "x,1,1.5,y",
        "x,1",
        "x,1,1,y,z",
    ]
    lines = [
        "note,value,id,kind",
        '"a,b",NA,17.0,NA',
        f",-inf,{2**53 + 1}.00,",
        *malformed,
    ]
    schema = StructType.fromDDL("id long, value double, kind string, absent double")
    folder = write_files(tmp_path, {"t.csv": "\n".join(lines)})
    records, extra_columns = read_csv_by_name(
        spark, folder, schema, multiline=multiline
    )
    expected = [
        (17, None, "NA", None, ["a,b"]),
        (2**53 + 1, -math.inf, None, None, [None]),
    ]
    assert (
        extra_columns == ["note"] and filter_well_formed(records).collect() == expected
    )
    assert [row.malformed_line for row in records.collect()] == [None, None, *malformed]


def test_chunked_hash_of_large_file_matches_in_memory_hash(
    spark, tmp_path, monkeypatch
):
    files = {"small": b"a", "a b+%/large.gz": gzip.compress(bytes(range(256)) * 9)}
    monkeypatch.setattr(file_hashes, "MAX_BYTES_IN_MEMORY", 100)
    monkeypatch.setattr(file_hashes, "_BYTES_PER_READ", 64)
    with session_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "100"}):
        hashes = hash_stored_files(spark, write_files(tmp_path, files)).collect()
    assert set(hashes) == {
        (name, hashlib.md5(content).hexdigest(), len(content))
        for name, content in files.items()
    }


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with pytest.raises(InterruptedError), scratch_tables(spark) as stage:
        files = stage(spark.range(5)).inputFiles()
        assert all(exists(spark, path) for path in files)
        raise InterruptedError
    assert files and not any(exists(spark, path) for path in files)


def test_line_hashes_accumulate_across_arrow_batches(spark):
    lines = spark.range(500).selectExpr(
        "string(id % 3) AS file_name", "-id AS line_no", "'ü' || id AS line_text"
    )
    contents = {
        str(last % 3): "".join(f"ü{n}\n" for n in range(last, -1, -3)).encode()
        for last in (498, 499, 497)
    }
    small_batch_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, small_batch_conf):
        hashes = sorted(hash_line_files(lines).collect())
    assert hashes == [
        (name, hashlib.md5(content).hexdigest(), len(content))
        for name, content in contents.items()
    ]


def test_second_manifest_reports_file_changes(spark, tmp_path):
    before_dir = write_files(
        tmp_path / "before", {"same": "a", "sub/edited": "b", "gone": "c"}
    )
    after_dir = write_files(
        tmp_path / "after", {"same": "a", "sub/edited": "B", "new": "dd"}
    )
    record_manifest(hash_stored_files(spark, before_dir), f"{tmp_path}/manifest")
    manifest = record_manifest(
        hash_stored_files(spark, after_dir), f"{tmp_path}/manifest"
    )
    assert min(manifest.collect()) == ("new", hashlib.md5(b"dd").hexdigest(), 2, 3, 4)
    changes = read_report(tmp_path / "manifest/changes").set_index("file_name").change
    assert changes.to_dict() == {
        "sub/edited": "changed",
        "gone": "removed",
        "new": "added",
    }


def test_journal_returns_latest_record(spark, tmp_path):
    journal = Journal(spark, write_files(tmp_path, {"_draft-of-a-crashed-run": "{"}))
    assert journal.latest() is None
    for number in range(18):
        journal.append({"number": number})
        assert journal.latest() == {"number": number}


@pytest.fixture
def stored(spark, tmp_path):
    schema = StructType.fromDDL("key long, value long NOT NULL")
    table = versioned.VersionedTable(spark, str(tmp_path), schema, ["key"])
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        table.overwrite(
            create_small_dataframe(
                spark, [(1, 1), (1, 2), (2, 1), (3, 1)], "key long, value long"
            )
        )
    return table


def test_replace_upserts_deletes_and_compacts(spark, stored, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_PARTS", 3)
    initial_snapshot = stored.read()
    stored.replace(
        create_small_dataframe(spark, [(1, 9), (4, 9)], "key long, value long")
    )
    stored.replace(
        create_small_dataframe(spark, [(4, 7)], "key long, value long"),
        create_small_dataframe(spark, [(2,), (4,)], "key long"),
    )
    assert sorted(stored.read().collect()) == [(1, 9), (3, 1), (4, 7)]

    stored.replace(create_small_dataframe(spark, [(2, 5)], "key long, value long"))
    assert sorted(stored.read().collect()) == [(1, 9), (2, 5), (3, 1), (4, 7)]
    assert len(stored.live_folders()) == 1
    assert sorted(initial_snapshot.collect()) == [(1, 1), (1, 2), (2, 1), (3, 1)]


def test_empty_replace_adds_no_parts(stored):
    folders_before = stored.live_folders()
    stored.replace(stored.read().limit(0))
    assert stored.live_folders() == folders_before


def test_compaction_skips_large_parts_and_unaffected_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_PARTS", 2)
    df = spark.range(400).selectExpr("id % 40 AS engine", "id AS cycle", "0L AS value")
    table = versioned.VersionedTable(
        spark, str(tmp_path), df.schema, ["engine", "cycle"]
    )
    table.overwrite(df)
    base_folders = set(table.live_folders())
    table.replace(df.limit(0), keys=df.where("cycle = 47"))
    table.replace(df.where("cycle = 7").withColumn("value", F.lit(9)))
    assert (
        len(base_folders) == 8
        and base_folders < set(table.live_folders())
        and len(table.live_folders()) == 9
    )
    assert_same_rows(
        table.read(),
        df.where("cycle != 47").withColumn("value", F.expr("if(cycle = 7, 9L, 0L)")),
    )
    pruned_df = table.read(near=df.where("cycle = 7"))
    assert pruned_df.collect() == [(7, 7, 9)] and len(pruned_df.inputFiles()) == 2


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    df = spark.range(80_000, numPartitions=8).selectExpr(
        "1L AS engine", "xxhash64(id) AS cycle"
    )
    table = versioned.VersionedTable(
        spark, str(tmp_path), df.schema, ["engine", "cycle"]
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    ):
        table.overwrite(df)
    assert len(table.live_folders()) == 1 and len(table.read().inputFiles()) >= 4


def test_failed_replace_leaves_table_unchanged(spark, stored):
    failing_expr = F.when(F.col("id") < 90, F.col("id")).otherwise(
        F.raise_error("executor lost")
    )
    with pytest.raises(SPARK_ERRORS):
        stored.replace(
            spark.range(100).select(
                F.col("id").alias("key"), failing_expr.alias("value")
            )
        )
    assert sorted(stored.read().collect()) == [(1, 1), (1, 2), (2, 1), (3, 1)]
