"""Jobs that validate a dataset or record fingerprints and manifests for change detection."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultsmith.operators.checks import (
    enforce,
    engine_fingerprints,
    hash_engines,
    run_checks,
    version_fingerprints,
)
from faultsmith.plans.outputs import write_reports
from faultsmith.session import checkpoint_dataframe
from faultsmith.sources.file_hashes import FILE_HASH_SCHEMA, compare_files
from faultsmith.sources.versioned import VersionedTable


def verify_dataset(
    labelled: DataFrame,
    source: DataFrame,
    strict: bool = False,
    work_path: str | None = None,
    publish: Callable[[], None] = lambda: None,
    scored: Sequence[str] = (),
) -> DataFrame:
    """Run the four integrity checks and return one row per check, optionally writing them to ``work_path/checks``.

    With ``strict``, a failed fatal check raises ``IntegrityError`` and poor score separation is logged as
    a warning. ``publish`` runs only if all fatal checks pass. For ``scored``, see ``run_checks``.
    """
    results = run_checks(labelled, source, publish, scored)
    if work_path:
        write_reports(work_path, checks=results.coalesce(1))
    if strict:
        enforce(results)
    return results


def fingerprint_versions(
    versions: Mapping[str, DataFrame], work_path: str
) -> DataFrame:
    """Return engine fingerprints for each table version and write version fingerprints to ``work_path/versions``."""
    engine_hashes = checkpoint_dataframe(hash_engines(versions))
    write_reports(work_path, versions=version_fingerprints(engine_hashes, versions))
    return engine_fingerprints(engine_hashes, len(versions))


def record_manifest(file_hashes: DataFrame, manifest_path: str) -> DataFrame:
    """Write and return a manifest of a dataset's file hashes, file count and total size.

    If a manifest already exists, files added, removed or changed since it was written are first reported in
    ``manifest_path/changes``.
    """
    schema = StructType.fromDDL(
        f"{FILE_HASH_SCHEMA}, dataset_files long, dataset_bytes long"
    )
    manifest = VersionedTable(
        file_hashes.sparkSession, manifest_path, schema, ["file_name"]
    )
    files = checkpoint_dataframe(file_hashes)
    if manifest.exists():
        write_reports(manifest_path, changes=compare_files(manifest.read(), files))
    file_count, total_bytes = files.agg(
        F.count("*"), F.zeroifnull(F.sum("size_bytes"))
    ).first()
    manifest.overwrite(
        files.withColumns(
            {"dataset_files": F.lit(file_count), "dataset_bytes": F.lit(total_bytes)}
        )
    )
    return manifest.read()
