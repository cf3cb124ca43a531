"""Helpers for operators written entirely in native Spark expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    explode,
    from_json,
    get,
    length,
    lit,
    sequence,
    size,
    transform,
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside an array function, Spark would recompute it per element."""
    return transform(F.array(value), lambda x: func(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a single-row generator so Spark does not inline it into downstream filters and projections."""
    return explode(F.array(value))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute cumulative sums or maxima of non-negative numbers, doubling the lookback offset on each pass."""

    def apply_step(acc: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - offset), lit(0)))
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), length(F.bin(size(array))) - 1), array, apply_step
        )

    return let(values, scan)


def constant(value: object, data_type: str) -> Column:
    """Convert nested lists and dictionaries to a single literal of type `data_type`."""
    return from_json(lit(json.dumps(value)), data_type)
