"""File content hashes and sizes for change detection between runs."""

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultsmith.functions.hashes import fingerprint, checksum_aggregates
from faultsmith.sources.storage import exists, warn_of_skipped_files
from faultsmith.sources.text_files import read_lines, relative_file_name

FILE_HASH_SCHEMA = "file_name string, md5 string, size_bytes long"
MAX_BYTES_IN_MEMORY = 256 << 20

_FILES_PER_BATCH = 10_000
_BYTES_PER_READ = 4 << 20


def hash_stored_files(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the MD5 and size of each file under ``folder``.

    Spark's reader supports any file system, but loads each file as a single value. Files larger than
    ``MAX_BYTES_IN_MEMORY`` are therefore streamed through Arrow, which supports local, HDFS, S3, GCS and Azure paths.
    """
    warn_of_skipped_files(spark, folder)
    files = spark.read.load(folder, format="binaryFile", recursiveFileLookup=True)
    file_name = relative_file_name(spark, folder).alias("file_name")
    size = F.col("length").alias("size_bytes")
    fits_in_memory = F.col("length") <= MAX_BYTES_IN_MEMORY

    @F.arrow_udf("string")
    def streamed_md5(uris: pa.Array) -> pa.Array:
        return pa.array(map(_stream_md5, uris.to_pylist()), pa.string())

    small_file_hashes = files.where(fits_in_memory).select(
        file_name, F.md5("content").alias("md5"), size
    )
    return small_file_hashes.union(
        files.where(~fits_in_memory).select(
            file_name, streamed_md5("_metadata.file_path"), size
        )
    )


def _stream_md5(address: str) -> str:
    fs, path = FileSystem.from_uri(address)
    digest = hashlib.md5(usedforsecurity=False)
    with fs.open_input_stream(path, compression=None) as stream:
        while chunk := stream.read(_BYTES_PER_READ):
            digest.update(chunk)
    return digest.hexdigest()


def hash_line_files(numbered_lines: DataFrame) -> DataFrame:
    """Compute each file's MD5 and size from a DataFrame of ``file_name``, ``line_no`` and ``line_text``.

    MD5 is inherently sequential, so a file cannot be split across tasks. Files are hashed in parallel, and
    each is streamed from a Spark sort that can spill to disk, so file size is not limited by memory.
    """
    content = F.concat("line_text", F.lit("\n")).cast("binary").alias("content")
    sorted_lines = numbered_lines.repartition("file_name").sortWithinPartitions(
        "file_name", "line_no"
    )
    return sorted_lines.select("file_name", content).mapInArrow(
        _hash_sorted_lines, FILE_HASH_SCHEMA
    )


def _hash_sorted_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_chunks() -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            runs = pc.run_end_encode(batch["file_name"])
            bounds = itertools.pairwise([0, *runs.run_ends.to_pylist()])
            for name, (start, end) in zip(runs.values.to_pylist(), bounds):
                yield name, b"".join(
                    batch["content"][start:end].to_numpy(zero_copy_only=False)
                )

    def iter_file_hashes() -> Iterator[dict]:
        for name, file_chunks in itertools.groupby(
            iter_chunks(), key=lambda chunk: chunk[0]
        ):
            digest = hashlib.md5(usedforsecurity=False)
            size = 0
            for _, content in file_chunks:
                digest.update(content)
                size += len(content)
            yield {"file_name": name, "md5": digest.hexdigest(), "size_bytes": size}

    file_hashes = iter_file_hashes()
    while output_rows := list(itertools.islice(file_hashes, _FILES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(output_rows)


def compare_files(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two tables of file hashes, reporting each ``change`` as ``added``, ``removed`` or ``changed``."""
    old_md5, new_md5 = F.col("old_md5"), F.col("md5")
    change = (
        F.when(old_md5.isNull(), "added")
        .when(new_md5.isNull(), "removed")
        .when(old_md5 != new_md5, "changed")
    )
    joined_df = before.select("file_name", new_md5.alias("old_md5")).join(
        after, "file_name", "full"
    )
    return joined_df.select("file_name", change.alias("change")).dropna()


def describe_table_files(spark: SparkSession, folder: str) -> dict | None:
    """Return a table's combined content hash, total size and file count, or None if it does not exist."""
    if not exists(spark, folder):
        return None
    files = hash_stored_files(spark, folder)
    totals = files.agg(
        *checksum_aggregates(files, ["md5"]),
        F.zeroifnull(F.sum("size_bytes")).alias("size_bytes"),
    )
    return (
        totals.select(
            fingerprint().alias("hash"), "size_bytes", F.col("row_count").alias("files")
        )
        .first()
        .asDict()
    )


def describe_text_files(spark: SparkSession, folder: str) -> dict:
    """Return the line count and a combined hash of all lines and their file names under ``folder``.

    Large files are split across tasks.
    """
    lines = read_lines(spark, folder)
    totals = lines.agg(*checksum_aggregates(lines, lines.columns))
    return (
        totals.select(fingerprint().alias("hash"), F.col("row_count").alias("lines"))
        .first()
        .asDict()
    )
