"""Test targets against hand-computed values, the knapsack solver against brute force, and the mix against its plan."""

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faultsmith.llm.mixing import (
    Mixture,
    fit_counts_to_budget,
    mix_documents,
    plan_mix,
    source_targets,
)
from faultsmith.llm.queries import source_mix
from faultsmith.operators import joins
from faultsmith.session import create_small_dataframe
from tests.comparison import run_sql_to_pandas
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
)

SCHEMA = "doc_id long, text string, source string"


def test_excess_budget_of_capped_sources_is_redistributed(spark):
    def get_targets(mixture: Mixture, sizes: dict) -> dict:
        sizes_df = create_small_dataframe(
            spark, sizes.items(), "source string, source_size long"
        )
        return dict(
            source_targets(sizes_df, mixture).select("source", "target").collect()
        )

    assert get_targets(Mixture(), {None: 100, "b": 100, "a": 100}) == {
        "a": 200,
        "b": 250 / 3,
        None: 500 / 3,
    }
    assert get_targets(Mixture(), {"Z": 10, "a": 900, "b": 90, "c": 0}) == {
        "Z": 20,
        "a": 1300,
        "b": 180,
        "c": 0,
    }
    assert get_targets(
        Mixture({"a": 1, "b": 4}, budget=0.5), {"a": 50, "b": 50, "c": 100}
    ) == {"a": 20, "b": 80, "c": 0}
    assert get_targets(Mixture(budget=5), {"a": 7, "b": 9}) == {"a": 14, "b": 18}


def test_targets_support_high_cardinality_sources(spark):
    num_sources = 300_000
    host_col = F.format_string("host-%06d", "id")
    size_col = F.col("id") * 7919 % 1000
    actual = source_targets(
        spark.range(num_sources).select(
            host_col.alias("source"), size_col.alias("source_size")
        )
    )
    actual = actual.toArrow().sort_by("source")
    weights = np.resize([3, 1, 2], num_sources)
    limits = 2 * actual["source_size"].to_numpy()
    low, high = 0.0, 2000.0
    for _ in range(60):
        mid = (low + high) / 2
        under_budget = np.minimum(mid * weights, limits).sum() < 0.75 * limits.sum()
        low, high = (mid, high) if under_budget else (low, mid)
    np.testing.assert_allclose(
        actual["target"].to_numpy(), np.minimum(low * weights, limits), rtol=1e-12
    )


@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 6), min_size=1, max_size=6),
    st.floats(0, 1),
)
@settings(deadline=None, max_examples=300)
def test_selection_minimizes_budget_error(histogram, budget_fraction):
    sizes, counts = np.array(list(histogram.items())).T
    budget, subset_sums = int(budget_fraction * (sizes @ counts)), {0}
    for size in np.repeat(sizes, counts):
        subset_sums |= {total + size for total in subset_sums}
    selected_counts = fit_counts_to_budget(sizes, counts, budget)
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert abs(selected_counts @ sizes - budget) == min(
        abs(total - budget) for total in subset_sums
    )


def test_selection_minimizes_budget_error_for_long_documents():
    sizes = np.array([100_000, 200_000, 150_000])
    assert {
        fit_counts_to_budget(sizes, np.ones(3, np.int64), 250_000, seed) @ sizes
        for seed in range(20)
    } == {250_000}
    rng = np.random.default_rng(0)
    for _ in range(200):
        sizes, counts = rng.integers(5_000, 300_000, 4), rng.integers(1, 7, 4)
        budget, subset_sums = int(rng.integers(sizes @ counts)), {0}
        for size in np.repeat(sizes, counts):
            subset_sums |= {total + size for total in subset_sums}
        selected_counts = fit_counts_to_budget(sizes, counts, budget)
        assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
        assert abs(selected_counts @ sizes - budget) == min(
            abs(total - budget) for total in subset_sums
        )


def test_large_budget_is_met_exactly_without_length_bias():
    sizes = np.arange(1, 5001)
    counts = 10**12 // np.arange(1, 5001) ** 3
    budget = int(sizes @ counts) * 3 // 10
    selected_counts = fit_counts_to_budget(sizes, counts, budget)
    assert (
        selected_counts @ sizes == budget
        and abs(selected_counts[2500:].sum() / counts[2500:].sum() - 0.3) < 0.01
    )


def test_mix_matches_plan_regardless_of_partitioning(spark):
    rows = [
        (i, generate_text(5 + i % 23, i), ("hot", "hot", "b", None)[i % 4])
        for i in range(400)
    ]
    rows += [(*row, "odd") for row in make_edge_case_rows()] + [(800, None, "void")]
    docs_df = documents(spark, rows, SCHEMA)
    mixture = Mixture({"hot": 1, "b": 1, None: 9, "odd": 30, "void": 1}, 1.0)
    plan = plan_mix(docs_df, mixture).collect()
    assert to_sorted_tuples(plan) == to_sorted_tuples(
        plan_mix(docs_df.repartition(7), mixture).collect()
    )
    sizes = [(doc_id, len((text or "").encode().split())) for doc_id, text, _ in rows]
    assert to_sorted_tuples(row[:2] for row in plan) == to_sorted_tuples(sizes)
    planned_words = Counter()
    planned_copies = Counter()
    for row in plan:
        planned_words[row.source_size, row.target] += row.size * row.copies
        planned_copies[row.doc_id] += row.copies
        assert (
            row.copies - row.target // max(row.source_size, 1) in (0, 1)
            and row.copies <= 2
        )
    assert all(
        abs(num_words - target) <= 0.5
        for (size, target), num_words in planned_words.items()
        if size < 60_000
    )
    mixed_rows = mix_documents(docs_df, mixture).collect()
    assert Counter(row.doc_id for row in mixed_rows) == planned_copies and set(
        mixed_rows
    ) <= set(docs_df.collect())


def test_salted_join_gives_same_mix_plan_as_broadcast_join(spark, monkeypatch):
    sources = [("hot", None, f"s{i % 20}")[i % 3] for i in range(300)]
    rows = [
        (i, generate_text(5 + i % 7, i), source) for i, source in enumerate(sources)
    ]
    docs_df = documents(spark, rows, SCHEMA)
    expected = to_sorted_tuples(plan_mix(docs_df).collect())
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 25)
    assert to_sorted_tuples(plan_mix(docs_df).collect()) == expected and len(
        expected
    ) == len(rows)


def test_empty_input_returns_no_rows(spark):
    assert mix_documents(documents(spark, [], SCHEMA)).collect() == []


def test_source_mix_query_minimizes_error_for_each_target(spark, fleet_dir):
    mix_pdf = (
        source_mix(spark, fleet_dir)
        .toPandas()
        .merge(run_sql_to_pandas("SELECT doc_id, source FROM documents", fleet_dir))
    )
    sources_pdf = mix_pdf.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    assert sources_pdf["size"].equals(sources_pdf.source_size) and np.isclose(
        sources_pdf.target.sum(), 1.5 * mix_pdf["size"].sum()
    )
    assert (mix_pdf.taken <= 2 * mix_pdf["size"]).all()
    for name, source in sources_pdf.iterrows():
        subset_sums, remainder = {0}, round(source.target % source["size"])
        for size in mix_pdf["size"][mix_pdf.source == name]:
            subset_sums |= {total + size for total in subset_sums}
        assert abs(source.taken - round(source.target)) == min(
            abs(total - remainder) for total in subset_sums
        )
