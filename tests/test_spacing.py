import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faultsmith.operators import spacing
from faultsmith.operators.faults import enforce_spike_spacing
from faultsmith.session import create_small_dataframe
from tests import brute_force

SCHEMA = "series long, id long, start long, end long"


def assert_matches_sequential_scan(spark, events: list[tuple[int, int, int]], gap: int):
    rows = [
        (series, event_id, start, start + length)
        for event_id, (series, start, length) in enumerate(events)
    ]
    result = spacing.number_events_with_min_gap(
        create_small_dataframe(spark, rows, SCHEMA),
        "series",
        "start",
        "end",
        gap,
        "no",
        "rejected",
    )
    expected = [
        (series, event_number, *outcome)
        for series in sorted({row[0] for row in rows})
        for event_number, outcome in enumerate(
            brute_force.spaced(
                [
                    (start, event_id, end)
                    for key, event_id, start, end in rows
                    if key == series
                ],
                gap,
            ),
            start=1,
        )
    ]
    assert (
        sorted(map(tuple, result.select("series", "no", "id", "rejected").collect()))
        == expected
    )


def fold_at_most_fifty(crossings, follow=spacing._follow_by_fold):
    assert crossings.count() <= 50
    return follow(crossings)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    events=st.lists(
        st.tuples(
            st.integers(0, 2), st.integers(-40, 200), st.sampled_from([0, 1, 2, 3, 50])
        ),
        min_size=20,
    ),
    gap=st.integers(1, 12),
    block_bits=st.integers(0, 6),
)
def test_matches_sequential_scan_for_any_block_size(spark, events, gap, block_bits):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(spacing, "BLOCK_BITS", block_bits)
        assert_matches_sequential_scan(spark, events, gap)


def test_first_event_determines_selection_throughout_dense_series(spark):
    """Chains that start one position apart never converge here, so no block can be resolved independently."""
    dense_events = [
        (series, start, 0) for series in (1, 2) for start in range(series, 20_000)
    ]
    assert_matches_sequential_scan(spark, dense_events, gap=10)


@pytest.mark.parametrize(
    "stride", [1, 5000, 2**50], ids=["dense", "sparse", "over the whole range"]
)
def test_series_with_many_blocks_is_chained_by_joins(spark, monkeypatch, stride):
    monkeypatch.setattr(spacing, "BLOCK_BITS", 3)
    monkeypatch.setattr(spacing, "MAX_CROSSINGS_PER_FOLD", 50)
    monkeypatch.setattr(spacing, "_follow_by_fold", fold_at_most_fifty)
    events = [(1, step * stride, step % 3 * stride) for step in range(-1500, 1500)]
    assert_matches_sequential_scan(spark, events, gap=4)


def test_many_long_events_are_not_folded_in_single_task(spark, monkeypatch):
    monkeypatch.setattr(spacing, "_follow_by_fold", fold_at_most_fifty)
    long_events = [(1, start, 5000 + start % 7) for start in range(400_000)]
    assert_matches_sequential_scan(
        spark, [*long_events, (2, 0, 1), (2, 5, 1), (2, 9000, 1)], gap=10
    )


def test_overflowing_end_index_is_clamped(spark):
    candidates = [
        (1, 1, 0, 2),
        (2, 1, 5, 2**63 - 1),
        (3, 1, 12, 1),
        (4, 1, 30, 2**63 - 1),
        (5, 1, 99, 1),
    ]
    df = create_small_dataframe(
        spark,
        candidates,
        "spike_id long, engine_id long, start_index long, duration long",
    )
    accepted_df = enforce_spike_spacing(df).select(
        "spike_id", "end_index", "rejected_after"
    )
    assert sorted(accepted_df.collect()) == [(1, 2, 1), (3, 13, 0), (4, 2**63 - 1, 1)]


def test_handles_duplicate_starts_and_events_spanning_blocks(spark):
    rng = np.random.default_rng(3)
    random_events = [(1, int(start), 2) for start in rng.integers(0, 60_000, 3000)]
    assert_matches_sequential_scan(
        spark, [(1, -50, 13_000), *random_events, *[(1, 30_000, 1)] * 2000], gap=10
    )


def test_rejected_event_does_not_suppress_later_events(spark):
    events = create_small_dataframe(
        spark,
        [(1, 1, 3, 6), (1, 2, 12, 13), (1, 3, 16, 18), (1, 4, 27, 28), (1, 5, 99, 100)],
        SCHEMA,
    )
    accepted_df = spacing.filter_by_min_gap(events, "series", "start", "end", 10)
    assert sorted((row.start, row.end) for row in accepted_df.collect()) == [
        (3, 6),
        (16, 18),
        (99, 100),
    ]
