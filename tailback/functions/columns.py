"""General-purpose column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    lit,
    lpad,
    pmod,
    unhex,
    when,
    xxhash64,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def all_not_null(*names: str) -> Column:
    """Return true if all columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return all_of(col(name).isNotNull() for name in names)


def is_finite(column: ColumnOrName) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    column = as_column(column)
    return (column > float("-inf")) & (column < float("inf"))


def floor_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    dividend = as_column(dividend)
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def total(column: ColumnOrName, where: Column | None = None) -> Column:
    """Sum a column with an optional filter, returning 0 instead of null when there are no values."""
    column = as_column(column)
    return coalesce(F.sum(column if where is None else when(where, column)), lit(0))


def fingerprint(*columns: ColumnOrName) -> Column:
    """Return a 128-bit hash of the columns. Unlike plain ``xxhash64``, it is sensitive to null positions."""
    parts = [
        part for column in map(as_column, columns) for part in (column, column.isNull())
    ]
    hashes = [lpad(F.hex(xxhash64(lit(seed), *parts)), 16, "0") for seed in (0, 1)]
    return unhex(concat(*hashes))


def with_column_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column whose expression is evaluated only once per row.

    With ``withColumn``, the optimizer would inline the expression into each downstream filter on the column.
    """
    return df.select("*", explode(array(expression)).alias(name))
