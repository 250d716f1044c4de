"""Brute-force reference implementations used to verify the library's results."""

import math

import numpy as np
import pandas as pd

from faultsmith.schema import FEATURES


def spaced(events: list[tuple[int, int, int]], min_gap: int) -> list[tuple[int, int]]:
    """Enforce a minimum gap between the (start, id, end) events of one series.

    Return the id of each accepted event and the number of events rejected after it.
    """
    accepted, last_end = [], None
    for start, event_id, end in sorted(events):
        if last_end is None or start >= last_end + min_gap:
            accepted.append((event_id, 0))
            last_end = end
        else:
            accepted[-1] = (accepted[-1][0], accepted[-1][1] + 1)
    return accepted


def average_path_length(size: int) -> float:
    if size <= 2:
        return size - 1
    return 2 * (math.log(size - 1) + 0.5772156649) - 2 * (size - 1) / size


def walk_forest(nodes: pd.DataFrame, point: np.ndarray, sample_size: int) -> float:
    """Compute one point's anomaly score by traversing each tree in the node table."""
    nodes_by_key = {(node.tree_id, node.node_no): node for node in nodes.itertuples()}
    path_lengths = []
    for tree_id in nodes.tree_id.unique():
        node = nodes_by_key[tree_id, 1]
        while node.feature:
            goes_right = point[FEATURES.index(node.feature)] > node.threshold
            node = nodes_by_key[tree_id, 2 * node.node_no + goes_right]
        path_lengths.append(node.depth + average_path_length(node.sample_rows))
    return 2 ** (-np.mean(path_lengths) / average_path_length(sample_size)) - 0.5


def compute_isolation_scores(
    points: np.ndarray, trees: int, sample_size: int = 256
) -> np.ndarray:
    """Score all points with an independently trained isolation forest."""
    rng = np.random.default_rng(1)
    path_lengths = np.zeros(len(points))

    def split_node(sample: np.ndarray, indices: np.ndarray, depth: int) -> None:
        splittable_axes = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == math.ceil(math.log2(sample_size)) or not len(splittable_axes):
            path_lengths[indices] += depth + average_path_length(len(sample))
            return
        axis = rng.choice(splittable_axes)
        threshold = rng.uniform(sample[:, axis].min(), sample[:, axis].max())
        split_node(
            sample[sample[:, axis] <= threshold],
            indices[points[indices, axis] <= threshold],
            depth + 1,
        )
        split_node(
            sample[sample[:, axis] > threshold],
            indices[points[indices, axis] > threshold],
            depth + 1,
        )

    for _ in range(trees):
        split_node(
            rng.choice(points, sample_size, replace=False), np.arange(len(points)), 0
        )
    return 2 ** (-path_lengths / trees / average_path_length(sample_size)) - 0.5


def auc(positive_scores: np.ndarray, negative_scores: np.ndarray) -> float:
    return (
        np.sign(
            np.subtract.outer(np.asarray(positive_scores), np.asarray(negative_scores))
        ).mean()
        + 1
    ) / 2


def compute_trimmed_stats(values: np.ndarray) -> tuple[int, int, float, float]:
    """Apply iterative 3-sigma clipping and return the retained count, iterations, mean and standard deviation."""
    iterations = 0
    while (
        np.ptp(values)
        and (is_outlier := np.abs(values - values.mean()) > 3 * values.std()).any()
    ):
        values = values[~is_outlier]
        iterations = iterations + 1
    return len(values), iterations, values.mean(), values.std()
