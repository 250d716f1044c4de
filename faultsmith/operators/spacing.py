"""Filter events to enforce a minimum gap after each kept event.

Whether an event is kept depends on every earlier decision in its series, so this cannot be expressed as a
window function. The work is distributed as follows:

1. Group events into blocks of consecutive start positions, which bounds the block size.
2. The chain of kept events can only enter a block at its first event, or at the next allowed start of an event
   in an earlier block. Compute the exit position for each of these few candidate entries.
3. Select the crossings, or (entry, exit) pairs, that lie on the chain. This is a much smaller instance of the same
   problem. Most series need only a single fold; longer ones use pointer jumping, implemented with joins.
4. Flag the kept events in each block, starting from its resolved entry.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultsmith.functions.folds import scan_left
from faultsmith.operators.joins import lookup_join
from faultsmith.operators.ordering import (
    SEGMENT,
    add_running_total,
    segment_by_counter,
    segment_by_range,
)
from faultsmith.session import checkpoint_dataframe
from faultsmith.sources.staging import scratch_tables

BLOCK_BITS = 12  # a block spans 4,096 positions
MAX_CROSSINGS_PER_FOLD = 1 << 14
LAST_POSITION = 2**63 - 1


def filter_by_min_gap(
    events: DataFrame, series_key: str, start: str, end: str, gap: int
) -> DataFrame:
    """Keep the first event of each series, then each event starting at least ``gap`` after the last kept one ends.

    ``start`` and ``end`` must be non-null integer columns with ``end >= start``. Ties on start are broken by
    comparing the event columns in order. A rejected event has no effect on later ones.
    """
    return (
        _flag_kept_events(events, series_key, start, _next_allowed_start(end, gap))
        .where("kept")
        .select("event.*")
    )


def number_events_with_min_gap(
    events: DataFrame,
    series_key: str,
    start: str,
    end: str,
    gap: int,
    number: str,
    rejected_col: str,
) -> DataFrame:
    """Filter like ``filter_by_min_gap``, adding a 1-based ``number`` and the count rejected after each kept event."""
    flagged = checkpoint_dataframe(
        _flag_kept_events(events, series_key, start, _next_allowed_start(end, gap))
    )
    segmented = segment_by_counter(flagged, ["series"], ["start"])
    return (
        add_running_total(
            segmented,
            ["series"],
            ["start"],
            F.col("kept").cast("long"),
            number,
            "_kept_count",
        )
        .groupBy("series", number)
        .agg(
            F.min_by("event", "start").alias("event"),
            (F.sum("copies") - 1).alias(rejected_col),
        )
        .select("event.*", number, rejected_col)
    )


def _next_allowed_start(end: str, gap: int) -> Column:
    """Return the earliest start position allowed after a kept ``event``."""
    if gap < 1:
        raise ValueError("gap must be at least 1")
    return F.coalesce(
        F.try_add(F.col("event")[end].cast("long"), F.lit(gap)), F.lit(LAST_POSITION)
    )


def _flag_kept_events(
    events: DataFrame, series_key: str, start: str, next_allowed_start: Column
) -> DataFrame:
    """Return one row per series and start, with its first ``event``, event count (``copies``) and ``kept`` flag."""
    blocks = checkpoint_dataframe(
        _group_into_blocks(events, series_key, start, next_allowed_start)
    )
    block_entries = _resolve_block_entries(blocks).withColumn(
        SEGMENT, F.shiftright("entry", BLOCK_BITS)
    )
    return (
        blocks.join(block_entries, ["series", SEGMENT], "left")
        .select("series", F.inline(_flag_kept_nodes(F.col("nodes"), F.col("entry"))))
        .select("series", "node.start", "node.event", "node.copies", "kept")
    )


def _resolve_block_entries(blocks: DataFrame) -> DataFrame:
    """Return the ``entry`` position of each block visited by its series' chain of kept events."""
    crossings = blocks.select(
        "series", F.inline_outer(F.transform("entries", _block_exit_position))
    )
    crossing_counts = blocks.groupBy("series").agg(
        F.sum(F.size("entries")).alias("size")
    )
    long_series = crossing_counts.where(F.col("size") > MAX_CROSSINGS_PER_FOLD)
    if not long_series.count():
        return _follow_by_fold(crossings)
    tagged = checkpoint_dataframe(
        lookup_join(crossings, long_series, ["series"], "left")
    )
    return _follow_by_fold(tagged.where("size IS NULL")).unionByName(
        _traverse_by_pointer_jumping(tagged.where("size > 0"))
    )


def _block_exit_position(entry: Column) -> Column:
    """Pair ``entry`` with its exit position: the next allowed start after traversing the block's kept nodes."""

    def advance(free: Column, _: Column) -> Column:
        def bisect(offset: Column, step: Column) -> Column:
            return F.when(
                F.get("nodes", offset + step - 1)["start"] < free, offset + step
            ).otherwise(offset)

        index = F.aggregate(
            F.lit([1 << bit for bit in reversed(range(BLOCK_BITS + 1))]),
            F.lit(0),
            bisect,
        )
        return F.when(free > F.element_at("nodes", -1)["start"], free).otherwise(
            F.get("nodes", index)["free_from"]
        )

    return F.struct(
        entry.alias("start"),
        F.aggregate(F.sequence(F.lit(0), "inner"), entry, advance).alias("free_from"),
    )


def _follow_by_fold(crossings: DataFrame) -> DataFrame:
    sorted_crossings = F.sort_array(
        F.collect_list(F.struct("start", "free_from"))
    ).alias("crossings")
    flagged_nodes = F.inline(
        _flag_kept_nodes(F.col("crossings"), F.col("crossings")[0]["start"])
    )
    kept_crossings = (
        crossings.groupBy("series")
        .agg(sorted_crossings)
        .select("series", flagged_nodes)
        .where("kept")
    )
    return kept_crossings.select("series", F.col("node.start").alias("entry"))


def _traverse_by_pointer_jumping(crossings: DataFrame) -> DataFrame:
    """Number the crossings, link each to its next allowed successor, and apply pointer jumping until the chain ends.

    After k iterations each pointer spans 2^k steps, and the first 2^k crossings of the chain are known.
    """
    endpoints = crossings.select(
        "series",
        "start",
        F.posexplode(F.array("free_from", "start")).alias("is_entry", "place"),
    )
    order_by = ["place", "is_entry", "start"]
    is_entry = F.col("is_entry")
    entry_count = F.col("passed")
    ranked = add_running_total(
        segment_by_range(endpoints, ["series"], order_by),
        ["series"],
        order_by,
        is_entry,
        "passed",
        "total",
    )
    # A crossing's exit comes after its entry, so the larger of its two running counts belongs to the exit.
    successor = F.when(F.max(entry_count) < F.max("total"), F.max(entry_count) + 1)
    with scratch_tables(crossings.sparkSession) as stage:
        nodes = stage(
            ranked.groupBy("series", "start").agg(
                F.min(entry_count).alias("node"), successor.alias("target")
            )
        )
        visited = nodes.where("node = 1").select("series", "node")
        pointers = nodes.select("series", "node", "target").dropna()
        while not pointers.where("node = 1").isEmpty():
            visited = stage(
                visited.union(
                    visited.join(pointers, ["series", "node"]).select(
                        "series", "target"
                    )
                )
            )
            doubled = pointers.join(
                pointers.toDF("series", "target", "further"), ["series", "target"]
            )
            pointers = stage(
                doubled.select("series", "node", F.col("further").alias("target"))
            )
        return checkpoint_dataframe(
            nodes.join(visited, ["series", "node"]).select(
                "series", F.col("start").alias("entry")
            )
        )


def _group_into_blocks(
    events: DataFrame, series_key: str, start: str, next_allowed_start: Column
) -> DataFrame:
    """Return one row per block with its sorted ``nodes`` (one per start) and candidate entry positions (``entries``).

    ``inner`` counts the nodes whose successor is in the same block.
    """
    nodes = (
        events.groupBy(
            F.col(series_key).alias("series"), F.col(start).cast("long").alias("start")
        )
        .agg(
            F.min(F.struct(*events.columns)).alias("event"),
            F.count("*").alias("copies"),
        )
        .withColumn("free_from", next_allowed_start)
    )
    start_block = F.shiftright("start", BLOCK_BITS)
    target_block = F.shiftright("free_from", BLOCK_BITS)
    is_start_block = F.col(SEGMENT) == start_block
    first_start = F.element_at("nodes", 1)["start"]
    last_start = F.element_at("nodes", -1)["start"]
    entries = F.array_union(
        F.array(first_start),
        F.filter("landings", lambda position: position <= last_start),
    )
    inner_count = F.size(
        F.filter("nodes", lambda node: node["free_from"] <= last_start)
    )
    return (
        nodes.withColumn(
            SEGMENT, F.explode(F.array_distinct(F.array(start_block, target_block)))
        )
        .groupBy("series", SEGMENT)
        .agg(
            F.sort_array(
                F.collect_list(
                    F.when(
                        is_start_block,
                        F.struct("start", "free_from", "copies", "event"),
                    )
                )
            ).alias("nodes"),
            F.collect_set(F.when(~is_start_block, F.col("free_from"))).alias(
                "landings"
            ),
        )
        .where(F.size("nodes") > 0)
        .select(
            "series",
            SEGMENT,
            "nodes",
            entries.alias("entries"),
            inner_count.alias("inner"),
        )
    )


def _advance_allowed_start(free: Column, node: Column) -> Column:
    """Return the next allowed start after keeping or rejecting ``node``, given the current allowed start ``free``."""
    return F.when(node["start"] >= free, node["free_from"]).otherwise(free)


def _flag_kept_nodes(nodes: Column, entry: Column) -> Column:
    """Pair each ``node`` with a ``kept`` flag for the chain starting at ``entry``. A null entry keeps no nodes."""
    allowed_starts = F.slice(
        scan_left(nodes, entry, _advance_allowed_start), 1, F.size(nodes)
    )

    def flag_node(node: Column, free: Column) -> Column:
        return F.struct(
            node.alias("node"),
            F.coalesce(node["start"] >= free, F.lit(False)).alias("kept"),
        )

    return F.zip_with(nodes, allowed_starts, flag_node)
