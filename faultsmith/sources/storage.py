"""File utilities for any Hadoop-compatible file system."""

import bisect
import itertools
import json
import logging
import re
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Files and subdirectories that Spark creates in a table directory.
_TABLE_ENTRIES_GLOB = "{part-*,*=*,_SUCCESS,_temporary,.spark-staging-*,.*.crc}"
_METADATA_FILE_PATTERN = (
    r"_SUCCESS|_temporary|_spark_metadata|\.spark-staging-.*|\..*\.crc"
)


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute, escaped URI in the format used by file scan metadata."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString().replace(":///", ":/", 1)


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything other than table files, so a mistyped path does not cause data loss."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    if len(fs.listStatus(hadoop_path)) > len(_glob(spark, path, _TABLE_ENTRIES_GLOB)):
        raise FileExistsError(
            f"{path} holds files that are not part of a table, and is not replaced"
        )


def warn_of_skipped_files(spark: SparkSession, directory: str) -> list[str]:
    """Warn about and return the paths under ``directory`` that Spark skips because of a ``_`` or ``.`` prefix."""
    skipped = []
    for depth in itertools.count():
        for entry in _glob(spark, directory, "[^_.]*/" * depth + "[_.]*"):
            segments = entry.getPath().toUri().getPath().split("/")[-depth - 1 :]
            if not re.fullmatch(_METADATA_FILE_PATTERN, segments[-1]):
                skipped.append("/".join(segments))
        if not _glob(spark, directory, "[^_.]*/" * depth + "[^_.]*/*"):
            break
    if skipped:
        log.warning(
            "%d files in %s are not read until they are renamed, such as %s",
            len(skipped),
            directory,
            skipped[0],
        )
    return sorted(skipped)


def _glob(spark: SparkSession, directory: str, pattern: str):
    fs, hadoop_path = resolve_path(
        spark, re.sub(r"([\\*?\[\]{}])", r"\\\1", directory) + f"/{pattern}"
    )
    return fs.globStatus(hadoop_path) or ()


class Journal:
    """A single-writer commit log, stored as sequentially numbered JSON files in a directory.

    Each record is written to a temporary file, renamed once complete, and immutable afterwards. Appending a
    record after writing the data it describes is an atomic commit: a crash cannot mark partial data as complete.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._files, self._folder = resolve_path(spark, path)

    def latest(self) -> dict | None:
        count = self._count()
        if not count:
            return None
        stream = self._files.open(self._record(count))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def append(self, record: dict) -> None:
        temp_path = self._folder.suffix(f"/_draft-{uuid.uuid4().hex}")
        final_path = self._record(self._count() + 1)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(record, indent=2).encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, final_path):
            raise OSError(f"could not publish {final_path}")

    def _record(self, sequence_number: int):
        return self._folder.suffix(f"/{sequence_number:010d}.json")

    def _count(self) -> int:
        """Count the records. Sequence numbers have no gaps, so a binary search avoids listing the directory."""

        def is_missing(sequence_number: int) -> bool:
            return not self._files.exists(self._record(sequence_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
