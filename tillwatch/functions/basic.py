"""Null-safe flags and ratios, and deterministic pseudorandom values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    lit,
    md5,
    substring,
    try_divide,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def flag(condition: ColumnOrName) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(as_column(condition), 1).otherwise(0)


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio, or 0 if the denominator is zero or either input is null."""
    return zero_if_null(try_divide(numerator, denominator))


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace nulls with a zero of the column's type."""
    return coalesce(value, lit(0))


def deterministic_uniforms(key: ColumnOrName, seed: int) -> list[Column]:
    """Return four independent uniform values in [0, 1) that depend only on the key and seed.

    Unlike ``rand``, they are reproducible across partitionings, retries and SQL engines.
    """
    digest = md5(concat(lit(f"{seed}:"), as_column(key)))
    hex_chunks = (substring(digest, start, 8) for start in (1, 9, 17, 25))
    return [conv(chunk, 16, 10).cast("bigint") / 2**32 for chunk in hex_chunks]
