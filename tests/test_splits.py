import pytest
from pyspark.sql import functions as F

from faultsmith.operators import splits
from faultsmith.queries.splits import split_class_balance
from faultsmith.session import create_small_dataframe
from faultsmith.sources.tables import load_table
from tests.comparison import assert_same_rows, to_pandas

LIST_SCHEMA = "engine_id long, list_name string"


def engines(spark, count: int):
    """Return two rows for each engine ID from 0 to ``count - 1``, plus one row with a null ID."""
    return spark.range(-1, 2 * count).select(
        F.when(F.col("id") >= 0, F.expr("id div 2")).alias("engine_id")
    )


@pytest.mark.parametrize(
    ("count", "test_size", "train"),
    [(1, 0.2, 0), (5, 0.2, 4), (260, 0.2, 208), (90, 0.3, 62)],
)
def test_train_split_size_is_exact(spark, count, test_size, train):
    assignment = to_pandas(
        splits.assign_split(engines(spark, count), test_size), "shuffle_rank"
    )
    assert assignment.shuffle_rank.tolist() == list(range(1, count + 1))
    assert assignment.split.tolist() == ["train"] * train + ["test"] * (count - train)
    assert set(assignment.train_engines) == {train} and set(assignment.row_count) == {2}


@pytest.mark.parametrize(
    ("id_type", "test_size"),
    [("long", 0.2), ("int", 0.5), ("string", 0.2), ("long", 0), ("long", 1)],
)
def test_split_rows_matches_join_with_assignment(spark, id_type, test_size):
    df = engines(spark, 50).select(F.col("engine_id").cast(id_type))
    split_df, assignment = splits.split_rows(df, test_size)
    assert_same_rows(
        split_df, df.join(assignment, "engine_id").select("engine_id", "split")
    )


def test_shuffle_rank_is_uncorrelated_with_ids_and_across_seeds(spark):
    first, second = (
        to_pandas(splits.assign_split(engines(spark, 10_000), seed=seed), "engine_id")
        for seed in (1, 2)
    )
    ranks = first.shuffle_rank
    assert (
        max(
            abs(ranks.corr(first.engine_id)),
            abs(ranks.autocorr()),
            abs(ranks.corr(second.shuffle_rank)),
        )
        < 0.04
    )


def test_class_balance_aggregates_assigned_rows_per_split(spark, awkward_dir):
    labelled = load_table(spark, awkward_dir, "labelled_readings")
    assigned_pdf = to_pandas(
        labelled.join(splits.assign_split(labelled), "engine_id"), "engine_id"
    )
    expected = assigned_pdf.groupby(["split", "fault_label"]).engine_id.agg(
        ["nunique", "size"]
    )
    result = to_pandas(split_class_balance(spark, awkward_dir), "split", "fault_label")
    assert (
        result[["engine_count", "row_count"]].to_numpy().tolist()
        == expected.to_numpy().tolist()
    )
    assert result.groupby("split").side_share.sum().tolist() == pytest.approx([1, 1])


def test_out_of_range_test_size_raises(spark):
    with pytest.raises(ValueError, match="test_size"):
        splits.assign_split(engines(spark, 3), test_size=20)


@pytest.mark.parametrize(
    ("listed", "train"),
    [
        ({}, 8),
        ({"train": range(3), "test": [2]}, 8),
        ({"train": range(9)}, 9),
        ({"test": range(6)}, 4),
    ],
    ids=["no lists", "on both lists", "too many train", "too many test"],
)
def test_extend_split_assigns_new_engines_to_train_up_to_target_size(
    spark, listed, train
):
    entries = [
        (engine_id, split)
        for split, engine_ids in listed.items()
        for engine_id in engine_ids
    ]
    result = to_pandas(
        splits.extend_split(
            engines(spark, 10), create_small_dataframe(spark, entries, LIST_SCHEMA)
        ),
        "engine_id",
    )
    assert result.engine_id.tolist() == list(range(10))
    assert (result.split == "train").sum() == train and set(result.train_engines) == {
        train
    }
    assert (
        result.listed_split.dropna().to_dict()
        == dict(entries)
        == result.dropna().split.to_dict()
    )
