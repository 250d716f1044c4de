"""Join corpus-wide shingle aggregates back to each document without shuffling a row per shingle.

Documents are hash-partitioned into blocks of a few megabytes. Each block pre-aggregates its keys and sends them as
packed requests to buckets partitioned by hash range. Each bucket aggregates across blocks and responds in request
order. This avoids skew: even a hot key found in a third of the corpus reaches its bucket only once per block.
When there are too many blocks for one task, requests are tree-aggregated through intermediate relays.
"""

import math
from collections.abc import Callable
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from faultsmith.llm.arrays import Ragged, split_batches, mark_run_starts, sort_hashes
from faultsmith.llm.texts import mix64
from faultsmith.parallelism import get_shuffle_partitions

BLOCK_BYTES = 4 << 20
SENDERS_PER_TASK = 1 << 18

# The bucket implies a key's high bits, so the low six bytes distinguish its million or so keys at any scale.
_SENT_BYTES = 6
_SENT_KEY = np.dtype(f"V{_SENT_BYTES}")
_WHOLE_KEY = np.dtype([("sent", _SENT_KEY), ("implied", f"V{8 - _SENT_BYTES}")])
_ROW_OVERHEAD_BYTES = 16
_REQUEST_SCHEMA = "bucket long, sender long, keys binary, totals binary"
_REPLY_SCHEMA = "bucket long, sender long, totals binary"


class AggregationRequest(NamedTuple):
    """A chunk's hashed keys, the value each contributes, and any context needed to build the output rows."""

    keys: np.ndarray
    values: np.ndarray
    context: Any


def map_with_corpus_totals(
    texts: DataFrame,
    build_request: Callable[[pa.RecordBatch], AggregationRequest],
    reducer: np.ufunc,
    build_output: Callable[[pa.RecordBatch, Any, np.ndarray], pa.Table],
    schema: str,
    annotations: DataFrame | None = None,
) -> DataFrame:
    """Aggregate by key across ``texts`` (``doc_id``, ``text``) with ``reducer``, then map the totals to rows.

    ``build_request`` receives a chunk of documents. ``build_output`` receives the same chunk, the request context
    and the corpus-wide total of each requested key, and returns rows matching ``schema``. Texts are shuffled once.

    ``annotations`` has one ``note`` per join key. Its other columns form that key, must exist in ``texts`` and must
    include ``doc_id``. Annotations share the texts' shuffle and appear in each chunk as a ``note`` column, which is
    null for unmatched texts.
    """
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text") + _ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    num_blocks = max(num_partitions, total_bytes // BLOCK_BYTES)
    combined = (
        texts
        if annotations is None
        else texts.unionByName(annotations, allowMissingColumns=True)
    )
    blocks = combined.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), num_blocks)
    ).repartition(num_partitions, "block")
    if annotations is not None:
        note = F.first("note", ignorenulls=True).over(
            Window.partitionBy("block", *annotations.drop("note").columns)
        )
        blocks = blocks.withColumn("note", note).where(F.isnotnull("text"))

    def aggregate_block(block: pa.Table):
        chunks = list(split_batches(block.to_batches()))
        requests = [build_request(chunk) for chunk in chunks]
        keys, values, _ = zip(*requests)
        # Rehash to avoid skew: keys selected for being low, such as minimizers, would all land in the first buckets.
        return (
            chunks,
            requests,
            _aggregate_by_key(
                mix64(np.concatenate(keys)), np.concatenate(values), reducer
            ),
        )

    def emit_requests(block: pa.Table) -> pa.Table:
        _, _, (keys, totals, _) = aggregate_block(block)
        buckets = (((keys >> 32) * np.uint64(num_blocks)) >> 32).astype(np.int64)
        starts = np.flatnonzero(mark_run_starts(buckets))
        return _pack_requests(
            block["block"][0].as_py(), buckets[starts], starts, keys, totals
        )

    def apply_responses(block: pa.Table, responses: pa.Table) -> pa.Table:
        chunks, requests, (_, _, inverse) = aggregate_block(block)
        totals = np.frombuffer(
            b"".join(responses.sort_by("bucket")["totals"].to_pylist()), np.int64
        )
        chunk_totals = Ragged.from_lengths(
            totals[inverse], [len(request.keys) for request in requests]
        )
        return pa.concat_tables(
            map(
                build_output,
                chunks,
                [request.context for request in requests],
                chunk_totals,
            )
        )

    responses = _aggregate_requests(
        blocks.groupBy("block").applyInArrow(emit_requests, _REQUEST_SCHEMA),
        num_blocks,
        reducer,
    )
    return (
        blocks.groupBy("block")
        .cogroup(_repartition_and_group(responses, "sender"))
        .applyInArrow(apply_responses, schema)
    )


def _pack_requests(
    sender: int,
    buckets: np.ndarray,
    starts: np.ndarray,
    keys: np.ndarray,
    totals: np.ndarray,
) -> pa.Table:
    """Serialize one request row per bucket, splitting ``keys`` and ``totals`` at the offsets in ``starts``."""
    offsets = np.append(starts, len(keys))
    return pa.table(
        {
            "bucket": buckets,
            "sender": np.full(len(buckets), sender),
            "keys": Ragged(
                keys.astype("<u8").view(_WHOLE_KEY)["sent"], offsets
            ).to_binary(),
            "totals": Ragged(totals, offsets).to_binary(),
        }
    )


def _aggregate_requests(
    requests: DataFrame, num_senders: int, reducer: np.ufunc
) -> DataFrame:
    """Return the global totals for each request's keys, using groups of at most ``SENDERS_PER_TASK`` rows.

    Above that limit, each relay merges up to that many requests for one bucket, requests their distinct keys, and
    fans the response back out to the senders.
    """

    def merge_requests(group: pa.Table) -> tuple[np.ndarray, np.ndarray, Ragged]:
        partial_totals = Ragged.from_binary(group["totals"], np.int64)
        keys = np.zeros(len(partial_totals.values), _WHOLE_KEY)
        keys["sent"] = Ragged.from_binary(group["keys"], _SENT_KEY).values
        distinct_keys, totals, inverse = _aggregate_by_key(
            keys.view("<u8"), partial_totals.values, reducer
        )
        return distinct_keys, totals, Ragged(inverse, partial_totals.offsets)

    def build_responses(
        group: pa.Table, totals: np.ndarray, inverse: Ragged
    ) -> pa.Table:
        sender_totals = Ragged(totals[inverse.values], inverse.offsets).to_binary()
        return group.select(["bucket", "sender"]).append_column("totals", sender_totals)

    def aggregate_bucket(group: pa.Table) -> pa.Table:
        _, totals, inverse = merge_requests(group)
        return build_responses(group, totals, inverse)

    def fan_in(group: pa.Table) -> pa.Table:
        keys, totals, _ = merge_requests(group)
        return _pack_requests(
            group["relay"][0].as_py(),
            group["bucket"][:1].to_numpy(),
            np.array([0]),
            keys,
            totals,
        )

    def fan_out(group: pa.Table, response: pa.Table) -> pa.Table:
        _, _, inverse = merge_requests(group)
        return build_responses(
            group, Ragged.from_binary(response["totals"], np.int64).values, inverse
        )

    if num_senders <= SENDERS_PER_TASK:
        return _repartition_and_group(requests, "bucket").applyInArrow(
            aggregate_bucket, _REPLY_SCHEMA
        )
    relays = _repartition_and_group(
        requests.withColumn("relay", F.expr(f"sender div {SENDERS_PER_TASK}")),
        "bucket",
        "relay",
    )
    responses = _aggregate_requests(
        relays.applyInArrow(fan_in, _REQUEST_SCHEMA),
        math.ceil(num_senders / SENDERS_PER_TASK),
        reducer,
    )
    responses = _repartition_and_group(
        responses.withColumnRenamed("sender", "relay"), "bucket", "relay"
    )
    return relays.cogroup(responses).applyInArrow(fan_out, _REPLY_SCHEMA)


def _repartition_and_group(rows: DataFrame, *keys: str) -> GroupedData:
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys).groupBy(
        *keys
    )


def _aggregate_by_key(
    keys: np.ndarray, values: np.ndarray, reducer: np.ufunc
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct keys, their totals, and each input key's index into the distinct keys."""
    sorted_keys, sort_indices = sort_hashes(keys)
    is_start = mark_run_starts(sorted_keys)
    inverse = np.empty(len(keys), np.int64)
    inverse[sort_indices] = np.cumsum(is_start) - 1
    return (
        sorted_keys[is_start],
        reducer.reduceat(values[sort_indices], np.flatnonzero(is_start)).astype(
            np.int64
        ),
        inverse,
    )
