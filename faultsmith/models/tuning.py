"""Grid search over isolation forest sizes, evaluated by fault detection AUC on held-out engines."""

import itertools
from collections.abc import Sequence
from functools import partial

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultsmith.models.forest import Forest, collect_nodes, score_from_path
from faultsmith.models.forest_fit import fit_forest
from faultsmith.models.scaler import Scaler
from faultsmith.operators.scores import compute_pooled_auc
from faultsmith.parallelism import run_concurrently
from faultsmith.schema import DEFAULT_SEED
from faultsmith.session import create_small_dataframe

TREE_COUNTS = (25, 50, 100, 200)
SAMPLE_SIZES = (64, 256, 512)
RESULT_SCHEMA = (
    "tree_count long, sample_size long, faulty_count long, healthy_count long, auc double, "
    "auc_rank long, is_best boolean"
)


def search_forest_sizes(
    healthy_train: DataFrame,
    held_out: DataFrame,
    tree_counts: Sequence[int] = TREE_COUNTS,
    sample_sizes: Sequence[int] = SAMPLE_SIZES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row per tree count and sample size, ranked by ROC AUC on ``held_out``.

    Both inputs must contain only complete rows. All configurations are scored in one pass over the held-out
    data. Ties go to the cheaper configuration: fewer trees first, then the smaller sample size.
    """
    scaler, tree_counts = Scaler.fit(healthy_train), sorted(set(tree_counts))
    jobs = [
        partial(_nested_forest_scores, healthy_train, scaler, tree_counts, size, seed)
        for size in set(sample_sizes)
    ]
    candidates = itertools.chain(*run_concurrently(held_out.sparkSession, *jobs))
    points = held_out.select("fault_label", scaler.vector().alias("point"))
    scores = points.select("fault_label", F.array(*candidates).alias("candidates"))
    # With plain inline, Spark adds a filter on the array, which would evaluate every forest UDF a second time.
    aucs = compute_pooled_auc(
        scores.select("fault_label", F.inline_outer("candidates")),
        by=["tree_count", "sample_size"],
    )

    ranked = sorted(
        aucs.collect(),
        key=lambda row: (-(row.auc or 0), row.tree_count, row.sample_size),
    )
    rows = [
        (*row, rank, rank == 1 and row.auc is not None)
        for rank, row in enumerate(ranked, start=1)
    ]
    return create_small_dataframe(held_out.sparkSession, rows, RESULT_SCHEMA)


def _nested_forest_scores(
    healthy: DataFrame,
    scaler: Scaler,
    tree_counts: Sequence[int],
    sample_size: int,
    seed: int,
) -> list[Column]:
    """Score ``point`` with successive prefixes of one large forest, so each tree is fitted and traversed once."""
    nodes = collect_nodes(
        fit_forest(healthy, scaler, tree_counts[-1], sample_size, seed)
    )
    rows_per_tree = min(sample_size, scaler.row_count)
    tree_id = pc.field("tree_id")
    candidates, path_sum = [], F.lit(0.0)
    for previous_count, tree_count in zip([0, *tree_counts], tree_counts):
        added_nodes = nodes.filter((tree_id > previous_count) & (tree_id <= tree_count))
        subforest = Forest(
            healthy.sparkSession, added_nodes, scaler.features, rows_per_tree
        )
        path_sum = path_sum + (tree_count - previous_count) * subforest.mean_path(
            F.col("point")
        )
        candidates.append(
            F.struct(
                F.lit(tree_count).alias("tree_count"),
                F.lit(sample_size).alias("sample_size"),
                score_from_path(path_sum / tree_count, rows_per_tree).alias(
                    "anomaly_score"
                ),
            )
        )
    return candidates
