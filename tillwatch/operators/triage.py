"""Transaction triage states, derived from analyst actions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tillwatch.operators.ordered import with_neighbours
from tillwatch.operators.skew import find_hot_keys

NEW = "new"
RESOLVED = "resolved"
ESCALATED = "escalated"
TRIAGE_STATES = (NEW, "under_review", RESOLVED, ESCALATED)


def is_valid_action() -> Column:
    """Return whether an action's status exactly matches a known state; never null."""
    status = col("triage_status")
    return status.isNotNull() & status.isin(*TRIAGE_STATES)


def get_current_states(actions: DataFrame) -> DataFrame:
    """Return the state set by the latest valid action, for each transaction that has one."""
    states = actions.filter(is_valid_action()).withColumns(
        {"updated_at": col("acted_at"), "first_acted_at": col("acted_at")}
    )
    return merge_states(states)


def merge_states(states: DataFrame) -> DataFrame:
    """Reduce to the latest state per transaction, regardless of row order or duplicates."""
    latest = F.max(struct("updated_at", "action_id", "triage_status", "analyst_id"))
    return states.groupBy("transaction_id").agg(
        *(
            latest[name].alias(name)
            for name in ("triage_status", "action_id", "analyst_id", "updated_at")
        ),
        F.min("first_acted_at").alias("first_acted_at"),
    )


def with_next_action(actions: DataFrame) -> DataFrame:
    """Deduplicate valid actions and add the state and time of the transaction's ``next`` action.

    This takes one shuffle and one window. Only hot transaction IDs are range-partitioned.
    """
    order = ["acted_at", "action_id"]
    valid_df = actions.filter(is_valid_action())
    events_df = valid_df.select("transaction_id", *order, "triage_status", "analyst_id")

    def with_next(df: DataFrame, sliced: bool) -> DataFrame:
        action = struct("triage_status", "acted_at")
        deduplicated_df = (
            df if sliced else df.repartition("transaction_id")
        ).distinct()
        return with_neighbours(
            deduplicated_df, ["transaction_id"], order, action, {"next": 1}, sliced
        )

    if not (hot_keys := find_hot_keys(events_df, "transaction_id")):
        return with_next(events_df, sliced=False)
    is_hot = col("transaction_id").isin(*hot_keys).eqNullSafe(True)
    regular_df = events_df.filter(~is_hot)
    hot_df = events_df.filter(is_hot)
    return with_next(regular_df, sliced=False).unionByName(
        with_next(hot_df, sliced=True)
    )


def with_triage_state(transactions: DataFrame, states: DataFrame) -> DataFrame:
    """Add ``triage_status`` and ``updated_at``, which default to ``new`` and null without a state."""
    status_df = states.select("transaction_id", "triage_status", "updated_at")
    return transactions.join(status_df, "transaction_id", "left").fillna(
        {"triage_status": NEW}
    )
