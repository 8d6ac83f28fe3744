"""Per-customer calculations that stay parallel when the data is skewed towards a few accounts.

Almost every customer's history is short and is best handled by one shuffle and plain windows.
A few accounts, such as a fleet card, are hot keys with too many rows for one task. ``Histories``
detects them by sampling the key column and routes their rows to a separate path that distributes
them across the cluster. Both paths are exact, so the split only affects performance.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tillwatch.functions.basic import ColumnOrName
from tillwatch.functions.money import ExactAmount
from tillwatch.operators import ordered
from tillwatch.operators.skew import find_hot_keys

PAYMENT_ORDER = ("timestamp", "transaction_id")

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Histories:
    """Rows split by ``customer_id`` into regular keys (``quiet``) and hot keys (``busy``)."""

    keys: tuple[str, ...]
    quiet: DataFrame
    busy: DataFrame | None = None
    busy_ids: tuple[str, ...] = ()

    @classmethod
    def of(cls, df: DataFrame, within: Sequence[str] = ()) -> Self:
        """Split ``df`` by hot key. It is read more than once, so it should be materialized.

        Each value of the ``within`` columns defines a separate history for the customer.
        """
        keys = ("customer_id", *within)
        hot_ids = tuple(
            key for key in find_hot_keys(df, "customer_id") if key is not None
        )
        if not hot_ids:
            return cls(keys, df)
        is_hot = col("customer_id").isNotNull() & col("customer_id").isin(*hot_ids)
        return cls(keys, df.filter(~is_hot), df.filter(is_hot), hot_ids)

    def rows(self) -> DataFrame:
        """Return the union of the regular and hot-key rows."""
        return self.quiet if self.busy is None else self.quiet.unionByName(self.busy)

    def map(self, transform: Transform, hot_transform: Transform | None = None) -> Self:
        """Apply ``transform`` to both parts, using ``hot_transform`` for hot keys if given."""
        hot_df = None if self.busy is None else (hot_transform or transform)(self.busy)
        return replace(self, quiet=transform(self.quiet), busy=hot_df)

    def with_cardholders(self, cardholders: DataFrame) -> Self:
        """Left-join the cardholder columns, which are null for a customer without a record.

        Regular rows stay partitioned by customer. Only the few hot-key records get a broadcast
        hint; for the rest, Spark chooses the join strategy by size.
        """

        def join_hot_keys(df: DataFrame) -> DataFrame:
            hot_cardholders_df = cardholders.filter(
                col("customer_id").isin(*self.busy_ids)
            )
            return df.join(broadcast(hot_cardholders_df), "customer_id", "left")

        return self.map(
            lambda df: df.join(cardholders, "customer_id", "left"), join_hot_keys
        )

    def with_neighbours(self, value: ColumnOrName, offsets: Mapping[str, int]) -> Self:
        """Add lags (negative offsets) or leads of ``value`` over the customer's transactions."""
        transform = partial(
            ordered.with_neighbours,
            keys=self.keys,
            order=PAYMENT_ORDER,
            value=value,
            offsets=offsets,
        )
        return self.map(partial(transform, sliced=False), transform)

    def with_running(
        self,
        values: Mapping[str, ColumnOrName],
        combine: Callable[[str], Column] = F.sum,
        order: Sequence[str] = PAYMENT_ORDER,
    ) -> Self:
        """Add running aggregates over the customer's rows, up to and including the current row."""
        transform = partial(
            ordered.with_running,
            keys=self.keys,
            order=order,
            values=values,
            combine=combine,
        )
        return self.map(partial(transform, sliced=False), transform)

    def with_lifetime_totals(self) -> Self:
        """Add the customer's ``lifetime_count`` of rows, ``lifetime_amounts`` (the count of
        non-null amounts) and ``lifetime_spent`` (their ``ExactAmount`` sum)."""
        customer_window = Window.partitionBy("customer_id")
        counts = {"lifetime_count": F.count("*"), "lifetime_amounts": F.count("amount")}
        amount = ExactAmount.of("amount")

        def add_totals_by_window(df: DataFrame) -> DataFrame:
            return df.repartition("customer_id").select(
                "*",
                *(
                    count.over(customer_window).alias(name)
                    for name, count in counts.items()
                ),
                *amount.total(customer_window).alias("lifetime_spent"),
            )

        def add_totals_by_broadcast_join(df: DataFrame) -> DataFrame:
            hot_key_totals_df = df.groupBy("customer_id").agg(
                *(count.alias(name) for name, count in counts.items()),
                *amount.total().alias("lifetime_spent"),
            )
            return df.join(broadcast(hot_key_totals_df), "customer_id")

        return self.map(add_totals_by_window, add_totals_by_broadcast_join)
