from contextlib import contextmanager

from pyspark.sql import SparkSession

from faultsmith.sources.versioned import VersionedTable


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Temporarily override the shared Spark session's configuration, restoring it on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def capture_partition_reads(monkeypatch) -> set[str]:
    """Return a set that records every partition subsequently read from any VersionedTable."""
    partitions_read = set()

    def load_spy(table, layout, original=VersionedTable._load):
        partitions_read.update(layout)
        return original(table, layout)

    monkeypatch.setattr(VersionedTable, "_load", load_spy)
    return partitions_read
