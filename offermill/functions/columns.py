"""Small helpers for building column expressions."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expression: Column) -> Column:
    """Prevent an expensive expression from being inlined into every filter and column that uses its result.

    The optimizer inlines projections, but not the output of a generator.
    """
    return F.explode(F.array(expression))


def map_lookup(key: Column, mapping: Mapping[str, str | int]) -> Column:
    """Look up ``key`` in a small dictionary, returning null if it is missing."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), key
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select``, ``agg`` or ``struct``."""
    return [column.alias(name) for name, column in columns.items()]


def total_size(array_col: Column | str) -> Column:
    """Sum array sizes across rows, treating null arrays as empty."""
    return F.coalesce(F.sum(F.array_size(array_col)), F.lit(0))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often ``func`` or its lambdas use it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call, regardless of length. Pass structs as dicts."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than ``value``, using binary search.

    Both arguments are evaluated at every step, so they should be column references, constants or bound by ``let``.
    """

    def search_step(count: Column, bit: Column) -> Column:
        candidate_count = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            F.get(sorted_array, candidate_count - 1) < value, candidate_count
        ).otherwise(count)

    highest_bit = F.log2(F.size(sorted_array) + 1).cast("int")
    return F.aggregate(F.sequence(highest_bit, F.lit(0)), F.lit(0), search_step)
