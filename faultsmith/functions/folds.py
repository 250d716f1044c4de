"""Helpers for sequential operations on array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHUNK_SIZE = 64


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def scan_left(
    values: Column, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Return ``initial`` followed by each intermediate state from folding ``step(state, value)`` over ``values``.

    Appending to an array copies it, so states are accumulated in small chunks rather than one at a time.
    """

    def scan(array: Column) -> Column:
        def scan_chunk(states: Column, start: Column) -> Column:
            chunk_states = F.aggregate(
                F.slice(array, start, _CHUNK_SIZE),
                F.slice(states, -1, 1),
                lambda acc, value: F.concat(
                    acc, F.array(step(F.element_at(acc, -1), value))
                ),
            )
            return F.concat(states, F.slice(chunk_states, 2, _CHUNK_SIZE))

        chunk_starts = F.sequence(
            F.lit(1), F.greatest(F.size(array), F.lit(1)), F.lit(_CHUNK_SIZE)
        )
        return F.aggregate(chunk_starts, F.array(initial), scan_chunk)

    return evaluate_once(values, scan)
