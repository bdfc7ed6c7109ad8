"""General-purpose column expression helpers."""

import functools
from collections.abc import Callable

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F


def reusable(builder: Callable) -> Callable:
    """Memoize an expression builder per SparkContext. Its arguments must be hashable.

    Each expression node takes several JVM calls to build, which adds up to a noticeable fraction
    of a second for expressions needed by every job and streaming micro-batch.
    """
    cached = functools.lru_cache(maxsize=64)(lambda sc, *args: builder(*args))
    return functools.wraps(builder)(
        lambda *args: cached(SparkContext.getOrCreate(), *args)
    )


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def sum_if(condition: Column, column: str = "count") -> Column:
    """Sum ``column`` where ``condition`` is true, like ``count_if`` for pre-aggregated rows."""
    return total(F.when(condition, F.col(column)))


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown through an expensive column that is filtered on downstream.

    Spark pushes a filter below a projection by inlining the column's expression at every
    reference. It can't push the filter below a generator, such as this single-element explode.
    """
    return F.explode(F.array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` or its lambdas reuse it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
