"""Warehouse integrity checks: Parquet enforces no constraints, and aggregates can go stale."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.operators import views
from loanlens.operators.changes import RowChanges
from loanlens.operators.quality import table_rule_violations
from loanlens.plans.unions import union_by_name
from loanlens.sources.schema import Table
from loanlens.sources.tables import (
    ALERTS,
    CORE_TABLES,
    DAILY_BALANCE,
    MONTHLY_SUMMARY,
    PENALTY_ANALYSIS,
    STATUS_HISTORY,
)
from loanlens.sources.warehouse import Snapshot

_TABLES_WITH_RULES = (*CORE_TABLES, MONTHLY_SUMMARY, STATUS_HISTORY, ALERTS)
_AGGREGATES = (
    (DAILY_BALANCE, views.daily_balance),
    (PENALTY_ANALYSIS, views.penalty_analysis),
)


def verify_warehouse(snapshot: Snapshot) -> DataFrame:
    """Return all rule violations in the core and output tables, and all mismatched aggregate rows.

    An aggregate row is reported as missing_row if a full recompute has more copies of it, or as
    stale_row if it has fewer. This also catches duplicate keys.
    """
    portfolio = snapshot.portfolio()
    violations = [table_rule_violations(portfolio, _TABLES_WITH_RULES)]
    violations += [
        _find_aggregate_mismatches(table, snapshot.read(table), recompute(portfolio))
        for table, recompute in _AGGREGATES
        if snapshot.has(table)
    ]
    return union_by_name(violations)


def _find_aggregate_mismatches(
    table: Table, actual: DataFrame, expected: DataFrame
) -> DataFrame:
    return (
        RowChanges(deleted=actual, inserted=expected)
        .signed()
        .groupBy(table.columns)
        .agg(F.sum("sign").alias("lacking"))
        .filter(F.col("lacking") != 0)
        .select(
            F.lit(table.name).alias("table_name"),
            F.when(F.col("lacking") > 0, "missing_row")
            .otherwise("stale_row")
            .alias("rule"),
            F.to_json(F.struct(*table.columns)).alias("value"),
        )
    )
