"""Test repeated-window removal against a brute-force count of all windows."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faultsmith.llm.queries import deduplicated_windows
from faultsmith.llm.repeated_windows import (
    remove_repeated_windows,
    find_repeated_suffixes,
)
from tests.comparison import run_sql
from tests.llm.corpus import (
    documents,
    replace_words,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
)


def find_repeated_windows_reference(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                duplicate_mask[start : start + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(text, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


@given(st.text("ab", min_size=20, max_size=120), st.integers(1, 19))
@settings(deadline=None)
def test_returns_repeated_suffixes_in_sorted_order(text, depth):
    starts = np.arange(len(text) - depth + 1)
    counts = Counter(text[start : start + depth] for start in starts)
    repeated_starts = find_repeated_suffixes(
        np.frombuffer(text.encode(), np.uint8),
        starts.copy(),
        np.zeros_like(starts),
        depth,
    )
    assert sorted(repeated_starts) == [
        start for start in starts if counts[text[start : start + depth]] > 1
    ]
    windows = [text[start : start + depth] for start in repeated_starts]
    assert windows == sorted(windows)


@pytest.mark.parametrize(("window", "sort_bytes"), [(400, 2 << 20), (45, 200)])
def test_matches_brute_force_window_count(spark, window, sort_bytes):
    """The small sort_bytes overflows the common passage's digit buckets, forcing refinement to the last level."""
    base_text = generate_text(400, "base")
    passage = generate_text(90, "passage", "aéü€")
    texts = [
        base_text,
        replace_words(base_text, [100, 130, 399]),
        "a" * 3000,
        "abc " * 500,
        "#" * window,
        "+" * (window + 1),
    ]
    texts += [
        f"<{generate_text(300, 'edge')[:size]}{marker}"
        for size, marker in ((window - 2, 1), (window - 2, 2))
    ]
    texts += [
        f"{marker}{generate_text(300, 'exact')[:window]}{marker}" for marker in "12"
    ]
    texts += [
        f"{generate_text(20, seed)} {passage} {generate_text(20, -seed)}"
        for seed in range(1, 40)
    ] + [generate_text(80, 0)] * 30
    rows = [*enumerate(texts), *make_edge_case_rows()]
    actual = remove_repeated_windows(
        documents(spark, rows), window, sort_bytes
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in actual
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        find_repeated_windows_reference(rows, window)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_windows(documents(spark, [])).collect() == []


def test_deduplicated_windows_query_reports_removal_stats(spark, data_root):
    rows = list(
        zip(
            *run_sql("SELECT doc_id, text FROM documents", data_root / "sf0.001")
            .to_pydict()
            .values()
        )
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in find_repeated_windows_reference(
            rows, 400
        )
    ]
    assert to_sorted_tuples(
        deduplicated_windows(spark, str(data_root / "sf0.001")).collect()
    ) == to_sorted_tuples(expected)
