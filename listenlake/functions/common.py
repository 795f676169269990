"""Column expression helpers shared across models."""

from collections.abc import Callable
from decimal import Decimal
from functools import cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    md5,
    struct,
    transform,
    when,
)


def surrogate_key(*columns: str) -> Column:
    """Return the hex MD5 hash of the non-null column values, cast to string and joined by `-`."""
    return md5(concat_ws("-", *(col(name).cast("string") for name in columns)))


def total(column: str) -> Column:
    """Sum a column, treating nulls as 0."""
    return F.sum(coalesce(column, lit(0)))


def decimal_literal(threshold: float) -> Column:
    """Return a decimal literal, avoiding floating-point error in threshold comparisons."""
    return lit(Decimal(str(threshold)))


def rounded_rate(numerator: Column, denominator: Column) -> Column:
    """Divide two counts, rounding half up to three decimals; null if the denominator is 0.

    Rounding uses integer arithmetic so that floating-point error cannot affect ties.
    """
    return when(
        denominator != 0,
        call_function("div", numerator * 2000 + denominator, denominator * 2) / 1000,
    )


def evaluate_once(*columns: Column) -> Column:
    """Project expensive named columns so that each is evaluated once per row.

    Predicate pushdown inlines a projected expression into every filter that uses it, evaluating it
    several times per row. Spark cannot push a filter through a generator.
    """
    return inline(array(struct(*columns)))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if it is used repeatedly or in a loop."""
    return transform(array(value), lambda x: func(x))[0]


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder per SparkContext to avoid repeated JVM calls."""

    @cache
    def build_cached(sc: SparkContext, *args: object) -> Column:
        return build(*args)

    return wraps(build)(lambda *args: build_cached(SparkContext.getOrCreate(), *args))
