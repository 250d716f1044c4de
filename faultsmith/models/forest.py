"""Isolation forest scoring, exposed as column expressions that need no shuffle."""

from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultsmith.models.forest_fit import DEFAULT_SAMPLE_SIZE, MAX_SAMPLED_ROWS
from faultsmith.schema import FEATURES

MAX_NODES = 2 * MAX_SAMPLED_ROWS
EULER_GAMMA = 0.5772156649

# Traversals (rows * trees) per batch; small enough for the working arrays to fit in the CPU cache.
_WALKS_PER_STEP = 12_800


def average_path_length(size: np.ndarray | int) -> np.ndarray:
    """Return the expected depth at which a random tree isolates one of ``size`` rows."""
    clamped_size = np.maximum(size, 3)
    estimate = (
        2 * (np.log(clamped_size - 1) + EULER_GAMMA)
        - 2 * (clamped_size - 1) / clamped_size
    )
    return np.where(size > 2, estimate, size == 2)


def score_from_path(mean_path: Column, sample_size: int) -> Column:
    """Convert a mean path length to a score in (-0.5, 0.5]. Positive means easier to isolate than average."""
    return (
        F.pow(
            2.0,
            F.try_divide(-mean_path, F.lit(float(average_path_length(sample_size)))),
        )
        - 0.5
    )


class Forest:
    """An isolation forest fitted on ``sample_size`` rows per tree. Its nodes are broadcast once."""

    def __init__(
        self,
        spark: SparkSession,
        nodes: pa.Table,
        features: Sequence[str],
        sample_size: int,
    ):
        self.nodes = nodes.sort_by([("tree_id", "ascending"), ("node_no", "ascending")])
        self.features = tuple(features)
        self.sample_size = sample_size
        self._arrays = (
            spark.sparkContext.broadcast(_flatten_trees(self.nodes, self.features))
            if len(nodes)
            else None
        )

    @classmethod
    def from_table(
        cls,
        nodes: DataFrame,
        features: Sequence[str] = FEATURES,
        sample_size: int = DEFAULT_SAMPLE_SIZE,
    ) -> "Forest":
        """Load a table of ``tree_id``, ``node_no``, ``feature``, ``threshold`` and ``sample_rows``."""
        return cls(nodes.sparkSession, collect_nodes(nodes), features, sample_size)

    def mean_path(self, points: Column | None = None) -> Column:
        """Return the mean path length over all trees, or null if a value is not finite or there are no trees.

        ``points`` is a feature array in the same units as the thresholds. It defaults to the unscaled features.
        """
        broadcast_arrays = self._arrays
        if broadcast_arrays is None:
            return F.lit(None).cast("double")

        @F.arrow_udf("double")
        def mean_path_udf(batch: pa.Array) -> pa.Array:
            matrix = (
                batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            )
            # Deduplicate before traversal: per-class copies of a reading arrive together and are often identical.
            row_bytes = matrix.view(f"V{matrix[0].nbytes}").ravel()
            _, unique_indices, inverse_indices = np.unique(
                row_bytes, return_index=True, return_inverse=True
            )
            means = _mean_paths(matrix[unique_indices], **broadcast_arrays.value)[
                inverse_indices
            ]
            return pa.array(means, mask=~np.isfinite(matrix).all(axis=1))

        return mean_path_udf(F.array(*self.features) if points is None else points)

    def score(self, points: Column | None = None) -> Column:
        """Return the anomaly score derived from ``mean_path``."""
        return score_from_path(self.mean_path(points), self.sample_size)

    def variant_scores(
        self, changes: Sequence[Mapping[str, Column]], points: Column | None = None
    ) -> Column:
        """Return an array with the row's ``score`` under each set of feature overrides in ``changes``.

        Each row is sent to the UDF and traversed once. A variant re-traverses only the trees where its values
        fall outside the bounds of the original row's leaf.
        """
        broadcast_arrays = self._arrays
        if broadcast_arrays is None:
            return F.lit(None).cast("array<double>")
        changes = [
            {name: change[name] for name in self.features if name in change}
            for change in changes
        ]
        changed = [[self.features.index(name) for name in change] for change in changes]

        @F.arrow_udf("array<double>")
        def variant_paths_udf(batch: pa.Array) -> pa.Array:
            matrix = (
                batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            )
            means = _variant_paths(matrix, changed, **broadcast_arrays.value).ravel()
            list_array = pa.FixedSizeListArray.from_arrays(
                pa.array(means, mask=np.isnan(means)), len(changed)
            )
            return list_array.cast(pa.list_(pa.float64()))

        overrides = F.array(*[value for change in changes for value in change.values()])
        mean_paths = variant_paths_udf(
            F.concat(F.array(*self.features) if points is None else points, overrides)
        )
        return F.transform(
            mean_paths, lambda mean_path: score_from_path(mean_path, self.sample_size)
        )

    def contributions(self, points: Column | None = None) -> Column:
        """Return each feature's reduction in expected path length, averaged over trees. Points must be finite."""
        broadcast_arrays = self._arrays
        if broadcast_arrays is None:
            return F.lit(None).cast("array<double>")

        @F.arrow_udf("array<double>")
        def contributions_udf(batch: pa.Array) -> pa.Array:
            means = _mean_contributions(
                batch.flatten().to_numpy().reshape(len(batch), -1),
                **broadcast_arrays.value,
            )
            return pa.FixedSizeListArray.from_arrays(
                means.ravel(), means.shape[1]
            ).cast(pa.list_(pa.float64()))

        return contributions_udf(F.array(*self.features) if points is None else points)


def collect_nodes(nodes: DataFrame) -> pa.Table:
    """Collect a node table to the driver, raising ``ValueError`` if it is too large to broadcast."""
    table = nodes.limit(MAX_NODES + 1).toArrow()
    if len(table) > MAX_NODES:
        raise ValueError(f"a forest holds at most {MAX_NODES} nodes")
    return table


def _flatten_trees(nodes: pa.Table, features: tuple[str, ...]) -> dict:
    """Flatten all trees into arrays with two slots per node, for its left and right branches.

    A branch with no child points back to its own node, so every traversal can take the same number of steps.
    """
    node_keys = list(zip(nodes["tree_id"].to_pylist(), nodes["node_no"].to_pylist()))
    slots = {node_key: 2 * position for position, node_key in enumerate(node_keys)}
    feature_names = nodes["feature"].to_pylist()
    thresholds = nodes["threshold"].to_pylist()
    successors = [
        (
            slot
            if name is None or threshold is None
            else slots.get((tree_id, 2 * node_no + branch), slot)
        )
        for ((tree_id, node_no), slot), name, threshold in zip(
            slots.items(), feature_names, thresholds, strict=True
        )
        for branch in (0, 1)
    ]
    depths = np.array([node_no.bit_length() - 1 for _, node_no in node_keys])
    return {
        "roots": np.array(
            [slot for (_, node_no), slot in slots.items() if node_no == 1]
        ),
        "columns": np.repeat(
            [features.index(name) if name else 0 for name in feature_names], 2
        ),
        "thresholds": np.repeat(nodes["threshold"].to_numpy(), 2),
        "successors": np.array(successors),
        "lengths": np.repeat(
            depths + average_path_length(nodes["sample_rows"].to_numpy()), 2
        ),
        "height": depths.max(),
    }


def _traverse_trees(
    rows: np.ndarray,
    roots: np.ndarray,
    columns: np.ndarray,
    thresholds: np.ndarray,
    successors: np.ndarray,
    height: int,
    only: np.ndarray | None = None,
) -> Iterator[np.ndarray]:
    """Traverse all trees at once, yielding each row's slot in each tree at the roots and after every step.

    ``only`` restricts the traversal to the given flat indices into the (row, tree) matrix.
    """
    if only is None:
        row_offsets = np.arange(0, rows.size, rows.shape[1])[:, None]
        slots = np.tile(roots, (len(rows), 1))
    else:
        row_indices = only // len(roots)
        row_offsets = row_indices * rows.shape[1]
        slots = roots.take(only - row_indices * len(roots))
    yield slots
    for _ in range(height):
        indices = columns.take(slots, mode="clip")
        indices += row_offsets
        goes_right = rows.take(indices, mode="clip") > thresholds.take(
            slots, mode="clip"
        )
        slots = successors.take(np.add(slots, goes_right, out=indices), mode="clip")
        yield slots


def _split_into_batches(matrix: np.ndarray, trees: int) -> list[np.ndarray]:
    batch_size = max(1, _WALKS_PER_STEP // trees)
    return np.split(matrix, range(batch_size, len(matrix), batch_size))


def _mean_paths(matrix: np.ndarray, lengths: np.ndarray, **trees) -> np.ndarray:
    means = []
    for rows in _split_into_batches(matrix, len(trees["roots"])):
        (leaves,) = deque(_traverse_trees(rows, **trees), maxlen=1)
        means.append(lengths.take(leaves).mean(axis=1))
    return np.concatenate(means)


def _leaf_bounds(
    column: int,
    columns: np.ndarray,
    thresholds: np.ndarray,
    successors: np.ndarray,
    height: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-slot bounds (low, high] within which ``column`` can vary without changing a row's leaf."""
    edges = np.flatnonzero(successors != np.arange(len(successors)) & ~1)
    parents = edges & ~1
    children = successors[edges]
    splits_on_column = columns[edges] == column
    edge_low = np.where(
        splits_on_column & (edges != parents), thresholds[edges], -np.inf
    )
    edge_high = np.where(
        splits_on_column & (edges == parents), thresholds[edges], np.inf
    )
    low = np.full(len(successors), -np.inf)
    high = np.full(len(successors), np.inf)
    for _ in range(height):
        low[children], high[children] = np.fmax(low[parents], edge_low), np.fmin(
            high[parents], edge_high
        )
    # Split nodes get an empty interval: a traversal stopped by a missing child may continue with another value.
    low[parents] = np.inf
    return low, high


def _variant_paths(
    matrix: np.ndarray,
    changed: Sequence[list[int]],
    lengths: np.ndarray,
    roots: np.ndarray,
    **nodes,
) -> np.ndarray:
    """Return the mean path length per row and variant, or NaN where a value is not finite.

    Each row of ``matrix`` holds the features, followed by each variant's values for its ``changed`` columns.
    """
    overrides = [
        (variant, column)
        for variant, columns in enumerate(changed)
        for column in columns
    ]
    bounds = {
        column: _leaf_bounds(column, **nodes)
        for column in {column for _, column in overrides}
    }
    width = matrix.shape[1] - len(overrides)
    means = []
    for rows in _split_into_batches(matrix, len(roots)):
        (leaves,) = deque(_traverse_trees(rows, roots, **nodes), maxlen=1)
        tree_leaves = leaves.T.copy()
        row_bounds = {
            column: (low.take(tree_leaves), high.take(tree_leaves))
            for column, (low, high) in bounds.items()
        }
        points, paths = (
            np.tile(base, (len(changed), 1, 1))
            for base in (rows[:, :width], lengths.take(leaves))
        )
        out_of_bounds = np.zeros((len(changed), *tree_leaves.shape), bool)
        for position, (variant, column) in enumerate(overrides, width):
            (low, high), values = row_bounds[column], rows[:, position].copy()
            points[variant, :, column] = values
            out_of_bounds[variant] |= (values <= low) | (values > high)
        stale_indices = np.flatnonzero(out_of_bounds.transpose(0, 2, 1))
        (new_leaves,) = deque(
            _traverse_trees(
                points.reshape(-1, width), roots, only=stale_indices, **nodes
            ),
            maxlen=1,
        )
        paths.reshape(-1)[stale_indices] = lengths.take(new_leaves)
        means.append(
            np.where(np.isfinite(points).all(axis=2), paths.mean(axis=2), np.nan).T
        )
    return np.concatenate(means)


def _mean_contributions(matrix: np.ndarray, lengths: np.ndarray, **trees) -> np.ndarray:
    """Return the reduction in expected path length per row and feature, averaged over trees.

    A node's length is its depth plus the expected remaining path, so a split contributes the parent's length
    minus the child's.
    """
    means = []
    for rows in _split_into_batches(matrix, len(trees["roots"])):
        contributions = np.zeros(rows.size)
        row_offsets = np.arange(0, rows.size, rows.shape[1])[:, None]
        for nodes, children in pairwise(_traverse_trees(rows, **trees)):
            indices = trees["columns"].take(nodes) + row_offsets
            deltas = lengths.take(nodes) - lengths.take(children)
            contributions += np.bincount(indices.ravel(), deltas.ravel(), rows.size)
        means.append(contributions.reshape(rows.shape) / len(trees["roots"]))
    return np.concatenate(means)
