"""Process change data capture (CDC) logs, ordered by change_id regardless of arrival order."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.operators.rules import status_changed
from loanlens.plans.joins import lookup, prune
from loanlens.plans.lineage import materialize, materialize_if_large
from loanlens.plans.ordered import running_maximum, with_previous
from loanlens.plans.unions import union_by_name

INSERT = "insert"
DELETE = "delete"


class RowChanges(NamedTuple):
    """The net row changes of a write. An update deletes the old row and inserts the new one."""

    deleted: DataFrame
    inserted: DataFrame

    @classmethod
    def inserting(cls, df: DataFrame) -> "RowChanges":
        """Create an insert-only change set."""
        return cls(df.limit(0), df)

    def signed(self) -> DataFrame:
        """Return all changed rows with a ``sign`` column: -1 for deletes and 1 for inserts."""
        deleted = self.deleted.select(*self.inserted.columns, F.lit(-1).alias("sign"))
        return deleted.unionByName(self.inserted.withColumn("sign", F.lit(1)))

    def applied_to(self, df: DataFrame, *keys: str) -> DataFrame:
        """Return ``df`` with the deletes, matched on ``keys``, removed and the inserts appended."""
        retained = null_safe_filter_join(df, self.deleted, keys, "left_anti")
        return retained.unionByName(self.inserted.select(df.columns))


def null_safe_filter_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a left_semi or left_anti join using null-safe equality on the join keys."""
    right_keys = right.select(*(F.col(key).alias(f"_their_{key}") for key in keys))
    return left.join(
        right_keys, [F.col(k).eqNullSafe(F.col(f"_their_{k}")) for k in keys], how
    )


def latest_changes(change_log: DataFrame, key: str) -> DataFrame:
    """Return the latest change for each ``key``.

    Uses an aggregate so that partial aggregation reduces hot keys before the shuffle.
    """
    value_columns = [name for name in change_log.columns if name != key]
    latest = change_log.groupBy(key).agg(
        F.max_by(F.struct(*value_columns), "change_id").alias("latest")
    )
    return latest.select(key, "latest.*")


def _with_previous_change(loans: DataFrame, change_log: DataFrame) -> DataFrame:
    """Deduplicate changes and add ``previous``: the prior change, or the stored loan if none."""
    changes = change_log.select(
        "change_id", "loan_id", "status", "changed_at"
    ).distinct()
    # A stored loan has a null change_id, so it sorts before its changes.
    stored = prune(loans.select("loan_id", "status"), change_log, "loan_id")
    states = materialize_if_large(union_by_name([changes, stored]))
    history = with_previous(states, ["loan_id"], ["change_id"], ["status"])
    return history.filter(F.col("change_id").isNotNull())


def status_transitions(loans: DataFrame, change_log: DataFrame) -> DataFrame:
    """Return the changes that move a loan from one non-null status to another."""
    return (
        _with_previous_change(loans, change_log)
        .select(
            "change_id",
            "loan_id",
            F.col("previous.status").alias("old_status"),
            F.col("status").alias("new_status"),
            "changed_at",
        )
        .filter(status_changed())
    )


def period_start_changes(loans: DataFrame, change_log: DataFrame) -> DataFrame:
    """Return the changes that start a status period, treating null as a distinct status."""
    is_new_loan = F.col("previous").isNull()
    status_differs = ~F.col("status").eqNullSafe(F.col("previous.status"))
    return (
        _with_previous_change(loans, change_log)
        .filter(is_new_loan | status_differs)
        .drop("previous")
    )


def status_periods(period_starts: DataFrame) -> DataFrame:
    """Build one SCD Type 2 row per period start, valid until the loan's next period starts."""
    with_recency = period_starts.withColumn("recency", F.bitwise_not("change_id"))
    return with_previous(with_recency, ["loan_id"], ["recency"], ["changed_at"]).select(
        "change_id",
        "loan_id",
        "status",
        F.col("changed_at").alias("valid_from"),
        F.col("previous.changed_at").alias("valid_to"),
    )


def merge_loan_change_history(
    loans: DataFrame, history: DataFrame | None, change_log: DataFrame
) -> DataFrame:
    """Merge the new, deduplicated changes in ``change_log`` into the ``history`` of prior batches.

    A history row is a change with the status and principal before and after it. The result has
    rows for the new changes, flagged ``is_new``, and corrected rows for existing changes that now
    directly follow one of them. A change later than all existing ones takes its old values from
    the stored loan, which another job may have updated in the meantime.
    """

    def build_state(status_column: str, amount_column: str) -> Column:
        return F.struct(
            F.col(status_column).alias("status"), F.col(amount_column).alias("amount")
        ).alias("state")

    change_columns = ["change_id", "loan_id", "changed_at"]
    current_state = build_state("status", "loan_amount")
    timeline_parts = [
        change_log.select(*change_columns, current_state, F.lit(True).alias("is_new"))
    ]
    stored = prune(loans, change_log, "loan_id").select(
        "loan_id", current_state, F.lit(True).alias("is_stored")
    )
    if history is not None:
        min_change_ids = change_log.groupBy("loan_id").agg(
            F.min("change_id").alias("oldest")
        )
        recent_history = history.filter(
            F.col("change_id") > change_log.agg(F.min("change_id")).first()[0]
        )
        later_changes = materialize(
            lookup(recent_history, min_change_ids, "loan_id").filter(
                "change_id > oldest"
            )
        )
        boundaries = later_changes.groupBy("loan_id").agg(
            F.min_by(build_state("old_status", "old_amount"), "change_id").alias(
                "state"
            ),
            F.max("change_id").alias("change_id"),
        )
        stored = stored.join(boundaries.drop("state"), "loan_id", "left")
        existing = later_changes.select(
            *change_columns, build_state("new_status", "new_amount")
        )
        existing = existing.withColumn("is_new", F.lit(False))
        timeline_parts += [boundaries.drop("change_id"), existing]
    timeline = materialize_if_large(union_by_name([*timeline_parts, stored]))
    return (
        with_previous(
            timeline, ["loan_id"], ["change_id", "is_stored"], ["state", "is_new"]
        )
        .filter(F.col("is_new") | (F.col("previous.is_new") & ~F.col("is_new")))
        .select(
            *change_columns,
            F.col("previous.state.status").alias("old_status"),
            F.col("state.status").alias("new_status"),
            F.col("previous.state.amount").alias("old_amount"),
            F.col("state.amount").alias("new_amount"),
            "is_new",
        )
    )


def with_principal_as_of(
    events: DataFrame, loans: DataFrame, history: DataFrame | None
) -> DataFrame:
    """Add the point-in-time loan_amount to each event (change_id, loan_id, changed_at).

    Uses the amount from the highest change_id at or before the event time, falling back to the
    amount before the loan's first change in ``history``, then to the stored amount. The result is
    null if the loan did not exist yet.
    """
    enriched_events = lookup(
        events, loans.select("loan_id", "loan_amount"), "loan_id", "left"
    )
    if history is None:
        return enriched_events
    history = prune(history, events, "loan_id")
    first_changes = history.groupBy("loan_id").agg(
        F.min(F.struct("change_id", "old_amount")).alias("first")
    )
    change_struct = F.struct("change_id", "new_amount").alias("step")
    timeline = union_by_name(
        [
            history.select("loan_id", "changed_at", "change_id", change_struct),
            lookup(
                enriched_events, first_changes, "loan_id", "left", events
            ).withColumn("is_event", F.lit(True)),
        ]
    )
    order_by = ["changed_at", "is_event", "change_id"]
    initial_amount = F.when(F.isnull("first"), F.col("loan_amount")).otherwise(
        F.col("first.old_amount")
    )
    return (
        running_maximum(
            materialize_if_large(timeline), ["loan_id"], order_by, latest=F.col("step")
        )
        .filter("is_event")
        .select(
            *events.columns,
            F.coalesce("latest.new_amount", initial_amount).alias("loan_amount"),
        )
    )
