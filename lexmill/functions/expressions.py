"""Helpers for composing column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a column by its exact name, quoting it so that dots and backticks are taken literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def bind(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    Spark re-evaluates an expression wherever it appears, and once per element inside a higher-order
    function. Without this binding, referencing a token array in a lambda takes quadratic time.
    """
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), 0)


def typed_literal(value: object, data_type: str) -> Column:
    """Convert a list or dict to a single constant-folded literal, instead of one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def array_indices(array: ColumnOrName) -> Column:
    """Return the zero-based indices of an array. Unlike ``sequence``, the result is empty for an empty array."""
    return F.transform(array, lambda _, index: index)


def between(array: ColumnOrName, start: Column, end: Column) -> Column:
    """Return the elements in the zero-based range ``[start, end)``. In a lambda, ``slice`` copies the whole array."""
    return F.transform(
        F.array_repeat(F.lit(0), end - start),
        lambda _, offset: F.get(array, start + offset),
    )


def all_finite(numbers: ColumnOrName) -> Column:
    """Return whether an array has no infinities or NaNs, or null if it has none but contains a null."""
    return F.forall(numbers, lambda number: F.abs(number) < float("inf"))


def fill_nulls(array: ColumnOrName, value: object) -> Column:
    """Replace the null elements of an array with ``value``."""
    return F.transform(array, lambda element: F.coalesce(element, F.lit(value)))


def or_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient, or 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform integer division without converting to floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def sigmoid(value: ColumnOrName) -> Column:
    return 1 / (1 + F.exp(-as_column(value)))
