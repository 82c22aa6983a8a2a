"""Running balances and dashboard aggregates.

All window functions here run over rows pre-aggregated by day or month, so window partition size
is bounded by the date range regardless of a loan's transaction volume.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loanlens.functions.dates import month_label, truncate_to_month
from loanlens.functions.lending import age_group
from loanlens.functions.money import TOTAL, coalesce_zero
from loanlens.operators.rollups import interest_per_loan, aggregate_penalties_by
from loanlens.operators.views import daily_movements
from loanlens.plans.joins import lookup
from loanlens.plans.unions import union_by_name
from loanlens.sources.portfolio import Portfolio


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _loan_balances(dated_entries: DataFrame) -> DataFrame:
    daily_window = Window.partitionBy("loan_id").orderBy("balance_date")
    return daily_movements(dated_entries).select(
        "loan_id",
        "balance_date",
        "net_change",
        F.sum("net_change").over(_cumulative_window(daily_window)).alias("balance"),
        F.lead("balance_date").over(daily_window).alias("next_date"),
    )


def running_loan_balance(book: Portfolio) -> DataFrame:
    """Return each known loan's principal balance per transaction date, and the next such date."""
    balances = _loan_balances(book.ledger.filter(F.col("transaction_date").isNotNull()))
    return balances.join(book.loans.select("loan_id"), "loan_id")


def portfolio_daily_outstanding(book: Portfolio, as_of: datetime) -> DataFrame:
    """Return the total balance and the number of loans with a positive balance.

    The result has one row per loan type and calendar day, up to ``as_of``.
    """
    as_of_date = F.lit(as_of.date())
    has_balance = (F.col("balance") > 0).cast("int")
    had_balance = (F.col("balance") > F.col("net_change")).cast("int")
    daily_changes = (
        _loan_balances(book.ledger.filter(F.col("transaction_date") <= as_of_date))
        .join(book.loans, "loan_id")
        .groupBy("loan_type", F.col("balance_date").alias("active_day"))
        .agg(
            F.sum("net_change").alias("change"),
            F.sum(has_balance - had_balance).alias("newly_owing"),
        )
    )
    daily_window = Window.partitionBy("loan_type").orderBy("active_day")
    balance_intervals = daily_changes.withColumns(
        {
            "outstanding": F.sum("change").over(_cumulative_window(daily_window)),
            "n_loans_owing": F.sum("newly_owing").over(
                _cumulative_window(daily_window)
            ),
            "quiet_until": F.coalesce(
                F.date_sub(F.lead("active_day").over(daily_window), 1), as_of_date
            ),
        }
    )
    net_change = F.when(
        F.col("balance_date") == F.col("active_day"), F.col("change")
    ).otherwise(0)
    return balance_intervals.withColumn(
        "balance_date", F.explode(F.sequence("active_day", "quiet_until"))
    ).select(
        "loan_type",
        "balance_date",
        net_change.cast(TOTAL).alias("net_change"),
        "outstanding",
        "n_loans_owing",
    )


def monthly_collections(book: Portfolio) -> DataFrame:
    """Sum scheduled and collected cash by loan type and month, with the cumulative shortfall."""
    installments = book.schedule.select(
        F.col("schedule_id").alias("row_id"),
        "loan_id",
        truncate_to_month("due_date").alias("month"),
        F.col("expected_amount").alias("scheduled"),
    )
    payments = book.repayments.select(
        F.col("repayment_id").alias("row_id"),
        "loan_id",
        truncate_to_month("repayment_date").alias("month"),
        F.col("repayment_amount").alias("collected"),
        F.when(F.col("is_late"), F.col("repayment_amount")).alias("collected_late"),
    )
    loan_types = book.loans.select("loan_id", "loan_type")
    amount_columns = ("scheduled", "collected", "collected_late")
    monthly_window = _cumulative_window(
        Window.partitionBy("loan_type").orderBy("month")
    )
    return (
        lookup(union_by_name([installments, payments]), loan_types, "loan_id")
        .groupBy("loan_type", "month")
        .agg(
            *(
                coalesce_zero(F.sum(name)).cast(TOTAL).alias(name)
                for name in amount_columns
            )
        )
        .withColumn(
            "cumulative_gap",
            F.sum(F.col("scheduled") - F.col("collected")).over(monthly_window),
        )
        .withColumn("month", month_label("month"))
    )


def dashboard_totals(book: Portfolio, as_of: date) -> DataFrame:
    """Aggregate exposure and income into a cube over loan type, status and age group.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: 4, 2 and 1 respectively. Each
    borrower belongs to exactly one age group, so borrower counts are additive across age groups
    and only the other two dimensions need expanding before borrowers are counted.
    """
    amount_columns = ("principal", "interest", "penalties")
    customer_totals = (
        book.loans.withColumnRenamed("loan_amount", "principal")
        .join(interest_per_loan(book.ledger), "loan_id", "left")
        .join(aggregate_penalties_by("loan_id", book.penalties), "loan_id", "left")
        .groupingSets(
            [
                ("customer_id", "loan_type", "status"),
                ("customer_id", "loan_type"),
                ("customer_id", "status"),
                ("customer_id",),
            ],
            "customer_id",
            "loan_type",
            "status",
        )
        .agg(
            (F.grouping_id() * 2).alias("level"),
            F.count("*").alias("n_loans"),
            *(F.sum(name).alias(name) for name in amount_columns),
        )
    )
    group_keys = ("level", "loan_type", "status")
    age_totals = (
        customer_totals.join(book.customers, "customer_id")
        .groupBy(*group_keys, age_group(as_of).alias("age_group"))
        .agg(
            F.count("*").alias("n_borrowers"),
            *(F.sum(name).alias(name) for name in ("n_loans", *amount_columns)),
        )
    )
    return (
        age_totals.groupingSets(
            [(*group_keys, "age_group"), group_keys], *group_keys, "age_group"
        )
        .agg(
            F.grouping("age_group").alias("all_ages"),
            *(
                F.sum(name).alias(name)
                for name in ("n_loans", "n_borrowers", *amount_columns)
            ),
        )
        .select(
            (F.col("level") + F.col("all_ages")).cast("int").alias("rollup_level"),
            "loan_type",
            "status",
            "age_group",
            "n_loans",
            "n_borrowers",
            *(coalesce_zero(name).cast(TOTAL).alias(name) for name in amount_columns),
        )
    )
