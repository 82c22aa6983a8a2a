"""Expose the loan portfolio to Spark SQL as temporary views and functions.

The functions are SQL UDFs over the library's own aggregates, so Spark inlines them. Calling one
for every row of a table is planned as a single join, and calling it for one customer aggregates
only that customer's rows. They execute no Python, and registering them reads no data.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from loanlens.operators import measures, views
from loanlens.sources.portfolio import Portfolio
from loanlens.sources.tables import (
    CORE_TABLES,
    DAILY_BALANCE,
    PENALTY_ANALYSIS,
    WAREHOUSE_TABLES,
)
from loanlens.sources.warehouse import Snapshot


def register_all(portfolio: Portfolio, as_of: datetime) -> None:
    """Register the core tables under their own names, plus all views and functions below."""
    for table in CORE_TABLES:
        portfolio.table(table).createOrReplaceTempView(table.name)
    views.daily_balance(portfolio).createOrReplaceTempView("mv_daily_balance")
    views.penalty_analysis(portfolio).createOrReplaceTempView("mv_penalty_analysis")
    register_customer_loan_summary(portfolio)
    register_overdue_loans(portfolio, as_of)
    register_measures(portfolio)
    register_top_late_customers(portfolio)


def register_stored(snapshot: Snapshot, as_of: datetime) -> None:
    """Register a full warehouse snapshot. The mv_ views use stored aggregates when available."""
    register_all(snapshot.portfolio(), as_of)
    for table in WAREHOUSE_TABLES:
        if table not in (DAILY_BALANCE, PENALTY_ANALYSIS):
            snapshot.read(table).createOrReplaceTempView(table.name)
        elif snapshot.has(table):
            snapshot.read(table).createOrReplaceTempView(f"mv_{table.name}")


def register_customer_loan_summary(portfolio: Portfolio) -> None:
    """Register the ``vw_customer_loan_summary`` view."""
    views.customer_loan_summary(portfolio).createOrReplaceTempView(
        "vw_customer_loan_summary"
    )


def register_overdue_loans(portfolio: Portfolio, as_of: datetime) -> None:
    """Register the ``vw_overdue_loans`` view."""
    views.overdue_loans(portfolio, as_of).createOrReplaceTempView("vw_overdue_loans")


def register_measures(portfolio: Portfolio) -> None:
    """Register the five scalar functions. Each returns 0 for an unknown customer or loan type."""
    _register_lookup(
        "fn_total_interest_paid",
        measures.yearly_interest_by_customer(portfolio),
        "amount",
        "DECIMAL(18, 2)",
        customer_id="BIGINT",
        year="INT",
    )
    _register_lookup(
        "fn_total_penalty_by_type",
        measures.yearly_penalties_by_customer(portfolio),
        "amount",
        "DECIMAL(18, 2)",
        customer_id="BIGINT",
        penalty_type="STRING",
        year="INT",
    )
    _register_lookup(
        "fn_avg_interest_rate_by_loan_type",
        measures.avg_interest_rate_by_loan_type(portfolio),
        "avg_rate",
        "DECIMAL(5, 2)",
        loan_type="STRING",
    )
    _register_lookup(
        "fn_avg_days_late_customer",
        measures.days_late_by_customer(portfolio),
        "avg_days_late",
        "DECIMAL(10, 2)",
        customer_id="BIGINT",
    )
    _register_lookup(
        "fn_repayment_on_time_ratio",
        measures.on_time_ratio_by_customer(portfolio),
        "on_time_ratio",
        "DECIMAL(5, 2)",
        customer_id="BIGINT",
    )


def _register_lookup(
    name: str, df: DataFrame, value_column: str, return_type: str, **key_types: str
) -> None:
    """Register a SQL function ``name`` that looks up ``value_column`` in ``df`` by unique key."""
    df.createOrReplaceTempView(f"{name}_values")
    parameters = ", ".join(
        f"wanted_{key} {sql_type}" for key, sql_type in key_types.items()
    )
    predicate = " AND ".join(f"{key} = wanted_{key}" for key in key_types)
    df.sparkSession.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS {return_type}
        RETURN coalesce((SELECT max({value_column}) FROM {name}_values WHERE {predicate}), 0)
        """)


def register_top_late_customers(portfolio: Portfolio) -> None:
    """Register the table function ``fn_top_late_customers(how_many, in_year)``."""
    portfolio.repayments.filter("is_late").createOrReplaceTempView("late_repayments")
    portfolio.loans.select("loan_id", "customer_id").createOrReplaceTempView(
        "loan_owners"
    )
    portfolio.customers.select("customer_id", "full_name").createOrReplaceTempView(
        "customer_names"
    )
    # LIMIT cannot be parameterized. A top-N in each of 64 buckets bounds the final one-task sort.
    portfolio.loans.sparkSession.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION fn_top_late_customers(how_many INT, in_year INT)
        RETURNS TABLE (customer_id BIGINT, full_name STRING, late_count BIGINT)
        RETURN
        WITH per_loan AS (
            SELECT loan_id, count(*) AS late_count
            FROM late_repayments
            WHERE repayment_date >= make_date(in_year, 1, 1)
              AND repayment_date <= make_date(in_year, 12, 31)
            GROUP BY loan_id
        ), per_customer AS (
            SELECT customer_id, sum(late_count) AS late_count
            FROM per_loan JOIN loan_owners USING (loan_id)
            GROUP BY customer_id
        ), heats AS (
            SELECT *, row_number() OVER (
                PARTITION BY pmod(xxhash64(customer_id), 64) ORDER BY late_count DESC, customer_id
            ) AS place_in_heat
            FROM per_customer JOIN customer_names USING (customer_id)
        ), ranked AS (
            SELECT *, row_number() OVER (ORDER BY late_count DESC, customer_id) AS place
            FROM heats WHERE place_in_heat <= how_many
        )
        SELECT customer_id, full_name, late_count FROM ranked WHERE place <= how_many
        """)
