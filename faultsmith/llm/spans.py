"""Join findings back to their texts and remove the spans they cover."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultsmith.functions.folds import evaluate_once
from faultsmith.llm.texts import select_document_texts

SPANS_FIELD = "spans array<struct<start: long, end: long>>"
SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def with_text_version(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and a ``version`` hash that distinguishes texts with a duplicate or null ID."""
    return select_document_texts(documents).withColumn("version", F.xxhash64("text"))


def null_safe_join_key(id_col: str = "doc_id") -> Column:
    """Wrap a document ID in a struct named ``key``, so that null IDs also match in a join."""
    return F.struct(F.col(id_col).alias("doc_id")).alias("key")


def key_texts_by_id(texts: DataFrame) -> DataFrame:
    """Select ``key`` and ``text``. All joins to the result within a query reuse a single shuffle of the texts."""
    return texts.select(null_safe_join_key(), "text")


def attach_findings(texts: DataFrame, findings: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and an array of the ``findings`` that match the text's ID and version."""
    findings_by_id = findings.groupBy(null_safe_join_key()).agg(
        F.collect_set(F.struct(*findings.drop("doc_id").columns)).alias("found")
    )
    matching_findings = evaluate_once(
        F.xxhash64("text"),
        lambda version: F.filter("found", lambda finding: finding.version == version),
    )
    joined = key_texts_by_id(texts).join(findings_by_id, "key", "left")
    return joined.select(
        "key.doc_id", "text", F.coalesce(matching_findings, F.array()).alias("findings")
    )


def merge_spans(findings: Iterable[dict]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent findings, each with a ``start`` and an exclusive ``end``, into sorted spans."""
    merged = []
    for start, end in sorted(
        (finding["start"], finding["end"]) for finding in findings
    ):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def outside_spans(data: bytes, spans: Iterable[tuple[int, int]]) -> bytes:
    """Return ``data`` with ``spans`` removed. The spans must be sorted and disjoint."""
    bounds = [0, *(bound for span in spans for bound in span), len(data)]
    return b"".join(data[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
