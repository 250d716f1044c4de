"""Weighted Jaccard similarity, and weighted MinHash, whose collision probability equals that similarity."""

import numpy as np

from faultsmith.llm.arrays import find_sorted
from faultsmith.llm.texts import mix64

_UNIFORMS = 5
_ELEMENTS_PER_STEP = 256


def weighted_jaccard(
    elements: np.ndarray,
    weights: np.ndarray,
    other_elements: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    """Return ``sum(min weights) / sum(max weights)`` for two weighted sets. Both must be sorted and non-empty."""
    indices, is_shared = find_sorted(other_elements, elements)
    intersection = np.minimum(
        weights[is_shared], other_weights[indices[is_shared]]
    ).sum()
    return intersection / (weights.sum() + other_weights.sum() - intersection)


class WeightedSampler:
    """Improved consistent weighted sampling (Ioffe, 2010).

    Random values are derived by hashing each (element, sample) pair, so no lookup table is stored.
    """

    def __init__(self, num_samples: int, seed: int):
        rng = np.random.default_rng(seed)
        self._salts = rng.integers(0, 1 << 64, (_UNIFORMS, 1, 1), np.uint64)
        self._multipliers = rng.integers(
            0, 1 << 32, (_UNIFORMS, num_samples, 1), np.uint32
        ) | np.uint32(1)

    def sample(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the MinHash signature: per sample, a hash of the selected element and its quantised log weight."""
        chunk_results = [
            self._draw(
                elements[start : start + _ELEMENTS_PER_STEP],
                weights[start : start + _ELEMENTS_PER_STEP],
            )
            for start in range(0, len(elements), _ELEMENTS_PER_STEP)
        ]
        ranks, hashes = map(np.stack, zip(*chunk_results))
        return hashes[ranks.argmin(axis=0), np.arange(ranks.shape[1])]

    def _draw(
        self, elements: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        bits = (
            mix64(elements ^ self._salts).astype(np.uint32) * self._multipliers
        ) >> 9
        uniform = (bits.astype(np.float32) + np.float32(0.5)) * np.float32(2**-23)
        r = -np.log(uniform[0] * uniform[1])
        c = -np.log(uniform[2] * uniform[3])
        beta = uniform[4]
        t = np.floor(np.log(weights).astype(np.float32) / r + beta)
        ranks = np.log(c) - r * (t - beta + 1)
        sample_indices = np.arange(len(ranks))
        min_indices = ranks.argmin(axis=1)
        hashes = mix64(
            elements[min_indices]
            + t[sample_indices, min_indices].astype(np.int64).view(np.uint64)
        )
        return ranks[sample_indices, min_indices], hashes


def band_hashes(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one hash per LSH band. Two sets share a band hash only if all samples in that band match."""
    positional_hashes = mix64(signature + np.arange(len(signature), dtype=np.uint64))
    return positional_hashes.reshape(num_bands, -1).sum(axis=1).view(np.int64)
