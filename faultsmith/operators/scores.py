"""Anomaly score reports: distributions, alarms and class separation metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultsmith.functions.values import finite_or_null, is_finite
from faultsmith.operators.joins import lookup_join
from faultsmith.operators.labelling import is_faulty, is_healthy
from faultsmith.operators.ordering import (
    add_row_index,
    add_running_total,
    segment_by_counter,
    segment_by_range,
)
from faultsmith.operators.quantiles import (
    QUARTILES,
    compute_exact_quantiles,
    get_values_at_ranks,
)
from faultsmith.session import checkpoint_dataframe

SCORE = "anomaly_score"
CLASS_HISTORY_KEYS = ("fault_label", "engine_id")
ALARM_THRESHOLD = 0.0
IQR_MULTIPLIER = 1.5


def is_alarm() -> Column:
    return is_finite(SCORE) & (F.col(SCORE) > ALARM_THRESHOLD)


def _select_valid_scores(labelled: DataFrame) -> DataFrame:
    return (
        labelled.select(*CLASS_HISTORY_KEYS, "cycle", SCORE)
        .dropna()
        .where(is_finite(SCORE))
    )


def _filter_class_scores(labelled: DataFrame, score_col: str = SCORE) -> DataFrame:
    return labelled.where((is_healthy() | is_faulty()) & is_finite(score_col))


def compute_max_cycle_scores(labelled: DataFrame) -> DataFrame:
    """Return the maximum finite score per class, engine and cycle."""
    return (
        _select_valid_scores(labelled)
        .groupBy(*CLASS_HISTORY_KEYS, "cycle")
        .agg(F.max(SCORE).alias(SCORE))
    )


def _add_iqr_fences(scored: DataFrame, group_col: str) -> DataFrame:
    """Add each group's exact quartiles and IQR fences. Null groups are dropped and non-finite scores become null."""
    cleaned = scored.dropna(subset=group_col).withColumn(SCORE, finite_or_null(SCORE))
    margin = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    fences = compute_exact_quantiles(
        cleaned, [group_col], SCORE, QUARTILES, few_groups=True
    ).select(
        group_col,
        *QUARTILES,
        (F.col("q1") - margin).alias("low_fence"),
        (F.col("q3") + margin).alias("high_fence"),
    )
    return lookup_join(cleaned, fences, [group_col])


def compute_box_statistics(
    scored: DataFrame, group_col: str = "fault_type"
) -> DataFrame:
    """Compute box plot statistics of the score per group: quartiles, whiskers and outlier count."""
    score = F.col(SCORE)
    low = F.col("low_fence")
    high = F.col("high_fence")
    return (
        _add_iqr_fences(scored.select(group_col, SCORE), group_col)
        .groupBy(group_col)
        .agg(
            F.count("*").alias("row_count"),
            F.count(score).alias("score_count"),
            F.least(F.min(F.when(score >= low, score)), F.max("q1")).alias(
                "whisker_low"
            ),
            *[F.max(name).alias(name) for name in QUARTILES],
            F.greatest(F.max(F.when(score <= high, score)), F.max("q3")).alias(
                "whisker_high"
            ),
            F.count_if(~score.between(low, high)).alias("outlier_count"),
        )
    )


def find_box_outliers(scored: DataFrame, group_col: str = "fault_type") -> DataFrame:
    """Return rows whose score is outside their group's IQR fences, with the ``side`` and the ``fence`` crossed."""
    score = F.col(SCORE)
    low = F.col("low_fence")
    high = F.col("high_fence")
    outliers = _add_iqr_fences(scored, group_col).where(~score.between(low, high))
    return outliers.select(
        *scored.columns,
        F.when(score < low, "low").otherwise("high").alias("side"),
        F.when(score < low, low).otherwise(high).alias("fence"),
    )


def compare_medians_to_healthy(labelled: DataFrame) -> DataFrame:
    """Compare the median score per engine and class with the same engine's healthy median."""
    scores = labelled.dropna(subset=CLASS_HISTORY_KEYS).where(is_finite(SCORE))
    medians = compute_exact_quantiles(
        scores, ["engine_id", "fault_label"], SCORE, {"median_score": 0.5}
    )
    # Each window partition holds only one row per class.
    healthy_median = F.max(F.when(is_healthy(), F.col("median_score"))).over(
        Window.partitionBy("engine_id")
    )
    return (
        medians.select(
            "engine_id",
            "fault_label",
            F.col("value_count").alias("score_count"),
            "median_score",
        )
        .withColumn("healthy_median", healthy_median)
        .withColumn("above_healthy", F.col("median_score") > F.col("healthy_median"))
    )


def summarise_scores_by_life_stage(
    labelled: DataFrame, num_stages: int = 10
) -> DataFrame:
    """Bucket each history into ``num_stages`` stages of equal row count and summarise scores per class and stage."""
    order_by = ["cycle", SCORE]
    group_cols = ["fault_label", "life_stage"]
    segmented = segment_by_counter(
        _select_valid_scores(labelled), CLASS_HISTORY_KEYS, order_by
    )
    life_stage = F.expr(f"{num_stages} * row_index div row_count").alias("life_stage")
    bucketed = checkpoint_dataframe(
        add_row_index(segmented, CLASS_HISTORY_KEYS, order_by).select(
            *CLASS_HISTORY_KEYS, life_stage, SCORE
        )
    )
    counts = bucketed.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("engine_id").alias("engine_count"),
        (F.count_if(is_alarm()) / F.count("*")).alias("alarm_share"),
    )
    medians = compute_exact_quantiles(
        bucketed, group_cols, SCORE, {"median_score": 0.5}, few_groups=True
    )
    return medians.join(counts, group_cols).select(
        *group_cols, "row_count", "engine_count", "median_score", "alarm_share"
    )


def get_top_cycles(labelled: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` highest-scoring cycles per class and engine.

    Spark applies the rank limit within each task before the shuffle, so even a long history shuffles only
    a few rows per task.
    """
    score_window = Window.partitionBy(*CLASS_HISTORY_KEYS).orderBy(
        F.desc(SCORE), "cycle"
    )
    ranked = compute_max_cycle_scores(labelled).withColumn(
        "score_rank", F.row_number().over(score_window)
    )
    rank = F.col("score_rank")
    return ranked.where(rank <= top_n).select(
        *CLASS_HISTORY_KEYS, rank.cast("long"), "cycle", SCORE
    )


def find_alarm_episodes(labelled: DataFrame) -> DataFrame:
    """Merge alarms on consecutive cycles into episodes, each with its cycle range and peak."""
    alarms = checkpoint_dataframe(compute_max_cycle_scores(labelled.where(is_alarm())))
    indexed = add_row_index(
        segment_by_counter(alarms, CLASS_HISTORY_KEYS, ["cycle"]),
        CLASS_HISTORY_KEYS,
        ["cycle"],
    )
    # Gaps and islands: cycle minus row index is constant within an episode, so it serves as the episode key.
    return (
        indexed.groupBy(
            *CLASS_HISTORY_KEYS, (F.col("cycle") - F.col("row_index")).alias("episode")
        )
        .agg(
            F.min("cycle").alias("start_cycle"),
            F.max("cycle").alias("end_cycle"),
            F.count("*").alias("cycle_count"),
            F.max(SCORE).alias("peak_score"),
            F.min_by("cycle", F.struct(-F.col(SCORE), "cycle")).alias("peak_cycle"),
        )
        .drop("episode")
    )


def compute_auc_by_class(
    labelled: DataFrame, score_col: str = SCORE, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ROC AUC of each fault class against the healthy class.

    A running count avoids a pairwise join: in score order, a faulty row outranks all preceding healthy rows.
    Healthy rows are counted once before and once after the faulty rows with the same score, which gives each
    concordant pair a weight of 2 and each tie a weight of 1. AUC is computed separately for each ``by`` group.
    """
    counts = (
        _filter_class_scores(labelled, score_col)
        .groupBy(*by, "fault_label", score_col)
        .agg(F.count("*").alias("copies"))
    )
    exploded = counts.withColumn(
        "turn", F.explode(F.when(is_healthy(), F.lit([0, 2])).otherwise(F.lit([1])))
    )
    order_by = [score_col, "turn"]
    healthy_count = F.when(is_healthy(), F.col("copies")).otherwise(0)
    ranked = add_running_total(
        segment_by_range(exploded, by, order_by),
        by,
        order_by,
        healthy_count,
        "half_wins",
        "halves",
    )
    weighted_pairs = F.sum(
        F.col("copies").cast("decimal(18, 0)")
        * F.col("half_wins").cast("decimal(18, 0)")
    )
    return (
        ranked.where(is_faulty())
        .groupBy(*by, "fault_label")
        .agg(
            F.sum("copies").alias("faulty_count"),
            F.shiftright(F.max("halves"), 1).alias("healthy_count"),
            F.try_divide(
                weighted_pairs.cast("double") / F.sum("copies"), F.max("halves")
            ).alias("auc"),
        )
    )


def compute_pooled_auc(
    labelled: DataFrame, score_col: str = SCORE, by: Sequence[str] = ()
) -> DataFrame:
    """Compute AUC like ``compute_auc_by_class``, with all fault classes pooled into one."""
    pooled = _filter_class_scores(labelled, score_col).withColumn(
        "fault_label", is_faulty().cast("long")
    )
    return compute_auc_by_class(pooled, score_col, by).drop("fault_label")


def compute_detection_rates(
    labelled: DataFrame, false_alarm_percents: Sequence[int] = (1, 5, 10)
) -> DataFrame:
    """Derive a score threshold for each allowed false alarm percentage and count the flagged rows per class."""
    scores = _filter_class_scores(labelled)
    score = F.col(SCORE)
    ranks = {
        f"at_{percent}": F.expr(f"value_count - 1 - {percent} * value_count div 100")
        for percent in false_alarm_percents
    }
    thresholds = get_values_at_ranks(
        scores.where(is_healthy()), ["fault_label"], SCORE, ranks, few_groups=True
    ).first()
    threshold_structs = [
        F.struct(
            F.lit(percent).cast("long").alias("false_alarm_percent"),
            F.lit(thresholds[name] if thresholds else None)
            .cast("double")
            .alias("threshold"),
        )
        for percent, name in zip(false_alarm_percents, ranks)
    ]
    return (
        scores.select("fault_label", SCORE, F.inline(F.array(*threshold_structs)))
        .dropna(subset="threshold")
        .groupBy("false_alarm_percent", "fault_label", "threshold")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(score > F.col("threshold")).alias("flagged_count"),
        )
        .withColumn("flagged_share", F.col("flagged_count") / F.col("row_count"))
    )
