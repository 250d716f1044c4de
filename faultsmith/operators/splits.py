"""Train/test splits grouped by engine, so that no engine's history leaks between splits."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultsmith.functions import moments
from faultsmith.functions.draws import random_bits
from faultsmith.operators.joins import lookup_join
from faultsmith.operators.ordering import add_global_row_number
from faultsmith.operators.reshape import aggregate_per_column, union_by_name
from faultsmith.schema import DEFAULT_SEED, FEATURES
from faultsmith.session import checkpoint_dataframe, create_small_dataframe

TRAIN, TEST = "train", "test"
DEFAULT_TEST_SIZE = 0.2


def count_engine_rows(df: DataFrame, entity_col: str = "engine_id") -> DataFrame:
    """Return the ``row_count`` of each non-null engine."""
    return (
        df.dropna(subset=entity_col)
        .groupBy(entity_col)
        .agg(F.count("*").alias("row_count"))
    )


def _engine_shuffle_key(engine: Column, seed: int) -> Column:
    return random_bits(seed, "engine shuffle", engine)


def shuffle_engines(
    engines: DataFrame, seed: int, entity_col: str = "engine_id"
) -> tuple[DataFrame, int]:
    """Add a 1-based ``shuffle_rank`` that depends only on the seed and the set of ids. Also return the engine count."""
    keyed = engines.withColumn("_draw", _engine_shuffle_key(F.col(entity_col), seed))
    ranked, engine_count = add_global_row_number(
        keyed, ["_draw", entity_col], "shuffle_rank"
    )
    return ranked.drop("_draw"), engine_count


def compute_train_size(engine_count: int, test_size: float) -> int:
    """Return the number of train engines, rounded down so that a single engine goes to test."""
    if not 0 <= test_size <= 1:
        raise ValueError(f"test_size must lie between 0 and 1, not {test_size}")
    return math.floor(engine_count * (1 - test_size))


def _split_by_rank(train_size: int) -> Column:
    return (
        F.when(F.col("shuffle_rank") <= train_size, TRAIN)
        .otherwise(TEST)
        .alias("split")
    )


def assign_split(
    df: DataFrame,
    test_size: float = DEFAULT_TEST_SIZE,
    seed: int = DEFAULT_SEED,
    entity_col: str = "engine_id",
) -> DataFrame:
    """Shuffle the engines and assign exactly ``1 - test_size`` of them (rounded down) to train, the rest to test."""
    ranked, engine_count = shuffle_engines(
        count_engine_rows(df, entity_col), seed, entity_col
    )
    train_size = compute_train_size(engine_count, test_size)
    train_engines = F.lit(train_size).cast("long").alias("train_engines")
    return ranked.select(
        entity_col,
        "row_count",
        train_engines,
        "shuffle_rank",
        _split_by_rank(train_size),
    )


def split_rows(
    df: DataFrame,
    test_size: float = DEFAULT_TEST_SIZE,
    seed: int = DEFAULT_SEED,
    entity_col: str = "engine_id",
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a non-null engine, tagged with their ``split``, and the matching ``assign_split`` result.

    An engine is in train if and only if its shuffle key sorts at or before that of the last train engine. The
    split is therefore a per-row expression and needs no join, regardless of fleet size.
    """
    assignment = assign_split(df, test_size, seed, entity_col)
    is_train = F.lit(False)
    if last_train := assignment.where(
        F.col("shuffle_rank") == F.col("train_engines")
    ).first():
        engine = F.col(entity_col)
        cutoff_engine = F.lit(last_train[entity_col]).cast(
            df.schema[entity_col].dataType
        )
        shuffle_key = _engine_shuffle_key(engine, seed)
        cutoff_key = _engine_shuffle_key(cutoff_engine, seed)
        is_train = (shuffle_key < cutoff_key) | (
            (shuffle_key == cutoff_key) & (engine <= cutoff_engine)
        )
    return (
        df.dropna(subset=entity_col).withColumn(
            "split", F.when(is_train, TRAIN).otherwise(TEST)
        ),
        assignment,
    )


def get_list_membership(engine_lists: DataFrame) -> DataFrame:
    """Return one row per engine on the train or test list, with ``in_train`` and ``in_test`` flags."""
    list_name = F.col("list_name")
    entries = engine_lists.where(F.isnotnull("engine_id") & list_name.isin(TRAIN, TEST))
    return entries.groupBy("engine_id").agg(
        F.bool_or(list_name == TRAIN).alias("in_train"),
        F.bool_or(list_name == TEST).alias("in_test"),
    )


def extend_split(
    df: DataFrame,
    engine_lists: DataFrame,
    test_size: float = DEFAULT_TEST_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each unlisted engine to a split, getting as close to ``test_size`` as existing assignments allow.

    An engine on both lists is assigned to test, since training on test data cannot be undone.
    """
    listed_split = (
        F.when(F.col("in_test"), TEST)
        .when(F.col("in_train"), TRAIN)
        .alias("listed_split")
    )
    membership = count_engine_rows(df).join(
        get_list_membership(engine_lists), "engine_id", "left"
    )
    engines = checkpoint_dataframe(membership.select("engine_id", listed_split))
    engine_count, listed_train_count = engines.agg(
        F.count("*"), F.count_if(F.col("listed_split") == TRAIN)
    ).first()

    unassigned, unassigned_count = shuffle_engines(
        engines.where(F.isnull("listed_split")), seed
    )
    new_train_count = min(
        unassigned_count,
        max(0, compute_train_size(engine_count, test_size) - listed_train_count),
    )
    return (
        engines.dropna(subset="listed_split")
        .withColumn("split", F.col("listed_split"))
        .unionByName(
            unassigned.select(
                "engine_id", "listed_split", _split_by_rank(new_train_count)
            )
        )
        .withColumn(
            "train_engines", F.lit(listed_train_count + new_train_count).cast("long")
        )
    )


def _get_listed_engines(engine_lists: DataFrame, list_name: str) -> DataFrame:
    return (
        engine_lists.where(F.col("list_name") == list_name)
        .select("engine_id")
        .dropna()
        .distinct()
    )


def filter_listed_engines(
    df: DataFrame, engine_lists: DataFrame, list_name: str
) -> DataFrame:
    """Return all rows for the engines on the named list, which may be as large as the entire fleet."""
    return lookup_join(
        df, _get_listed_engines(engine_lists, list_name), ["engine_id"], "left_semi"
    ).select(*df.columns)


def add_split_from_lists(df: DataFrame, engine_lists: DataFrame) -> DataFrame:
    """Add ``split``: test for the engines on the test list and train for all others."""
    test_engines = _get_listed_engines(engine_lists, TEST).withColumn(
        "split", F.lit(TEST)
    )
    split = F.coalesce("split", F.lit(TRAIN)).alias("split")
    return lookup_join(df, test_engines, ["engine_id"], "left").select(
        *df.columns, split
    )


def summarise_split(assignment: DataFrame) -> DataFrame:
    """Count engines and rows per split from the result of ``assign_split``."""
    return assignment.groupBy("split").agg(
        F.count("*").alias("engine_count"), F.sum("row_count").alias("row_count")
    )


def count_classes_by_split(labelled: DataFrame, assignment: DataFrame) -> DataFrame:
    """Count engines and rows per split and label, with each label's share of the rows in its split."""
    history_counts = (
        labelled.dropna(subset="fault_label")
        .groupBy("engine_id", "fault_label")
        .count()
    )
    class_counts = (
        history_counts.join(assignment.select("engine_id", "split"), "engine_id")
        .groupBy("split", "fault_label")
        .agg(F.count("*").alias("engine_count"), F.sum("count").alias("row_count"))
    )
    return class_counts.withColumn(
        "side_share",
        F.col("row_count") / F.sum("row_count").over(Window.partitionBy("split")),
    )


def compare_shapes(datasets: Mapping[str, DataFrame], baseline_name: str) -> DataFrame:
    """Count rows, columns, engines and classes per labelled dataset, with its row share relative to the baseline."""
    tagged = [
        df.select(F.lit(name).alias("dataset"), "engine_id", "fault_label")
        for name, df in datasets.items()
    ]
    totals = (
        union_by_name(*tagged)
        .groupBy("dataset", "engine_id", "fault_label")
        .count()
        .groupBy("dataset")
        .agg(
            F.sum("count"),
            F.count_distinct("engine_id"),
            F.count_distinct("fault_label"),
        )
    )
    counts = dict.fromkeys(datasets, (0, 0, 0)) | {
        row[0]: row[1:] for row in totals.collect()
    }
    total_rows = counts[baseline_name][0]
    return create_small_dataframe(
        totals.sparkSession,
        [
            (
                name,
                rows,
                len(datasets[name].columns),
                engines,
                classes,
                rows / total_rows if total_rows else None,
            )
            for name, (rows, engines, classes) in counts.items()
        ],
        "dataset string, row_count long, column_count long, engine_count long, class_count long, row_share double",
    )


def find_leaks(df: DataFrame, engine_lists: DataFrame) -> DataFrame:
    """Classify each engine in the data or on a list as ``leak`` (in both splits), ``unassigned``, ``no_data`` or ``ok``."""
    in_train = F.col("in_train")
    in_test = F.col("in_test")
    status = (
        F.when(in_train & in_test, "leak")
        .when(F.col("row_count") == 0, "no_data")
        .when(~in_train & ~in_test, "unassigned")
        .otherwise("ok")
    )
    engines = get_list_membership(engine_lists).join(
        count_engine_rows(df), "engine_id", "full"
    )
    return engines.fillna(
        {"in_train": False, "in_test": False, "row_count": 0}
    ).withColumn("status", status)


def compute_feature_shift(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's test mean shift in train standard deviations. Expects complete rows with a ``split``."""
    value = F.col("value")
    train_value = F.when(~F.col("held_out"), value)
    test_value = F.when(F.col("held_out"), value)
    split_stats = aggregate_per_column(
        df.withColumn("held_out", F.col("split") == TEST),
        features,
        "feature",
        F.count(train_value).alias("train_rows"),
        F.count(test_value).alias("test_rows"),
        moments.mean(train_value).alias("train_mean"),
        moments.mean(test_value).alias("test_mean"),
        moments.scale(train_value).alias("train_scale"),
        ids=["held_out"],
    )
    shift = (F.col("test_mean") - F.col("train_mean")) / F.col("train_scale")
    return (
        split_stats.drop("position")
        .fillna(0, ["train_rows", "test_rows"])
        .withColumn("mean_shift", shift)
    )
