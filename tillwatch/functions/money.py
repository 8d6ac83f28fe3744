"""Arithmetic on monetary amounts that are stored as doubles but represent decimals such as 10.17.

Nearly every amount is a small whole number of cents. These are summed as integers, which is several
times faster than using Spark's high-precision decimals. Use ``total`` for display-only values and
``ExactAmount`` for values that drive decisions, such as limit checks and rankings.
"""

from decimal import Decimal
from typing import NamedTuple, Self

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rint,
    signum,
    struct,
    try_add,
    try_multiply,
    when,
)

from tillwatch.functions.basic import ColumnOrName, as_column, zero_if_null

# Billions of amounts of this size can be summed as 64-bit integer cents without overflow.
_FAST_PATH_LIMIT = 1e7

# A double has at most 17 significant digits, so one of these types represents any amount from
# 10^-10 to 10^22 exactly.
_DECIMAL_TYPES = ("decimal(37,26)", "decimal(30,8)")
_SUBCENT_SCALE = 26
_SUBCENT_UNITS_PER_CENT = Decimal(10 ** (_SUBCENT_SCALE - 2))
_WIDE_INTEGER = "decimal(38,0)"

# Scaling by a power of two preserves precision and keeps sums of the largest doubles finite.
_REMAINDER_UNIT = 2.0**40


def total(amount: ColumnOrName) -> Column:
    """Aggregate function: return the sum of the amounts, or 0 if there are none.

    Fractional cents are summed separately from whole cents, so the result does not drift with
    row count or row order.
    """
    amount = as_column(amount)
    cents = when(F.abs(amount) < _FAST_PATH_LIMIT, rint(amount * 100)).otherwise(0.0)
    return zero_if_null(F.sum(cents) / 100 + F.sum(amount - cents / 100))


class ExactAmount(NamedTuple):
    """An amount split into three exact integer components and a floating-point remainder.

    Small whole-cent amounts use only ``cents``. Other amounts are stored as two decimals:
    ``wide_cents`` and ``grains`` (sub-cent units of 10^-26). Any remainder is stored in the double
    ``rest``. Never subtract sums of ``rest``: rounding can lose small values added to large ones.
    Unused components are null, and ``cents`` is null only for a null amount.
    """

    cents: Column
    wide_cents: Column
    grains: Column
    rest: Column

    @classmethod
    def of(cls, amount: ColumnOrName) -> Self:
        """Convert a double column to the exact decimal amount it represents."""
        amount = as_column(amount)
        cents = rint(amount * 100)
        needs_decimal = (cents / 100 != amount) | (F.abs(amount) >= _FAST_PATH_LIMIT)
        candidates = (
            _split_decimal(amount.try_cast(dtype)) for dtype in _DECIMAL_TYPES
        )
        wide_cents, subcents, decimal_part = map(coalesce, *candidates)
        remainder = (amount - zero_if_null(decimal_part)) / _REMAINDER_UNIT
        return cls(
            when(needs_decimal, 0).otherwise(cents.try_cast("bigint")),
            *(when(needs_decimal, part) for part in (wide_cents, subcents, remainder)),
        )

    @classmethod
    def names(cls, prefix: str) -> list[str]:
        """Return the component column names for the given prefix."""
        return [f"{prefix}_{part}" for part in cls._fields]

    @classmethod
    def named(cls, prefix: str) -> Self:
        """Build an amount from existing component columns with the given prefix."""
        return cls(*map(col, cls.names(prefix)))

    def alias(self, prefix: str) -> list[Column]:
        """Alias the component columns with the given prefix, for use in ``select`` or ``agg``."""
        return [part.alias(column) for part, column in zip(self, self.names(prefix))]

    def total(self, window: WindowSpec | None = None) -> Self:
        """Sum the amounts per group, or over ``window`` if given. Return null if there are none."""
        return self._make(
            F.sum(part) if window is None else F.sum(part).over(window) for part in self
        )

    def total_since(
        self,
        start: Column,
        time: Column,
        running_window: WindowSpec,
        prior_window: WindowSpec,
    ) -> Self:
        """Sum the amounts in ``running_window`` whose ``time`` is at or after ``start``.

        ``prior_window`` must cover the rows before ``start``. Both frames are expanding, so the
        cost is linear. Nonzero remainders are rare, and are collected and summed again for each row.
        """
        entry = when(
            self.rest != 0, struct(time.alias("time"), self.rest.alias("rest"))
        )
        remainder = aggregate(
            collect_list(entry).over(running_window),
            lit(0.0),
            lambda acc, x: when(x["time"] >= start, acc + x["rest"]).otherwise(acc),
        )
        integer_sums = zip(self.total(running_window)[:-1], self.total(prior_window))
        return self._make(
            [
                *(running - zero_if_null(prior) for running, prior in integer_sums),
                remainder,
            ]
        )

    def as_double(self) -> Column:
        """Convert the amount to a double, always preserving its sign."""
        wide_cents, subcents, remainder = map(zero_if_null, self[1:])
        cents = self.cents + wide_cents
        unscaled = try_add(try_multiply(cents, lit(_SUBCENT_UNITS_PER_CENT)), subcents)
        nearest = concat(unscaled.cast("string"), lit(f"E-{_SUBCENT_SCALE}")).cast(
            "double"
        )
        fallback = (
            cents.cast("double")
            + subcents.cast("double") / float(_SUBCENT_UNITS_PER_CENT)
        ) / 100
        is_fast_path = (wide_cents == 0) & (subcents == 0)
        decimal_part = when(is_fast_path, self.cents / 100).otherwise(
            coalesce(nearest, fallback)
        )
        return decimal_part + remainder * _REMAINDER_UNIT

    def sort_keys(self) -> list[Column]:
        """Return sort keys that order amounts by exact value and tie only for equal amounts."""
        wide_cents, subcents, remainder = map(zero_if_null, self[1:])
        cent_fraction = pmod(subcents, lit(_SUBCENT_UNITS_PER_CENT))
        cents = (
            self.cents
            + wide_cents
            + (subcents - cent_fraction) / lit(_SUBCENT_UNITS_PER_CENT)
        )
        overflow = when(F.abs(remainder) > 1, remainder).otherwise(0.0)
        return [
            cents.cast("double") / 100 / _REMAINDER_UNIT + overflow,
            cents,
            cent_fraction,
            remainder,
        ]

    def exceeds(self, limit: ColumnOrName) -> Column:
        """Check whether the amount is strictly greater than an integer limit."""
        limit_cents = as_column(limit).cast("bigint") * 100
        return self._replace(cents=self.cents - limit_cents).as_double() > 0

    def exceeds_padded_mean(
        self, total_spent: Self, count: Column, factor: int
    ) -> Column:
        """Evaluate ``self / (total_spent / count + 1) > factor`` without division."""
        smoothed_total = total_spent._replace(cents=total_spent.cents + count * 100)
        lhs, rhs = (
            [x.cents, *map(zero_if_null, x[1:])] for x in (self, smoothed_total)
        )
        difference = self._make(
            left * count - right * factor for left, right in zip(lhs, rhs)
        )
        return difference.as_double() * signum(smoothed_total.as_double()) > 0


def _split_decimal(decimal: Column) -> tuple[Column, Column, Column]:
    """Return a decimal's whole cents, remaining sub-cent units, and full value as a double."""
    cent_fraction = decimal % lit(Decimal("0.01"))
    cents = (decimal - cent_fraction).cast("decimal(24,2)") * 100
    subcents = cent_fraction * lit(Decimal(10**_SUBCENT_SCALE))
    return (
        cents.cast(_WIDE_INTEGER),
        subcents.cast(_WIDE_INTEGER),
        decimal.cast("double"),
    )
