"""Tests for physical plan properties that determine query cost on a large portfolio."""

from datetime import date

import pytest

from loanlens import Portfolio
from loanlens.operators.servicing import monthly_statements
from loanlens.queries.catalog import all_queries
from tests.support import physical_plan, settings


@pytest.fixture
def plan_of(spark, example_extract, large_plans):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda name: physical_plan(
            all_queries()[name].run(spark, example_extract)
        )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("interest_collected", "LessThanOrEqual(transaction_date,2024-12-31)"),
        ("total_interest_paid", "GreaterThanOrEqual(transaction_date,2024-01-01)"),
        ("total_penalty_by_type", "EqualTo(penalty_type,late_fee)"),
        ("trailing_penalties", "GreaterThanOrEqual(transaction_date,2024-09-30)"),
        ("top_late_customers", "GreaterThanOrEqual(repayment_date,2024-01-01)"),
    ],
)
def test_filters_are_pushed_down_to_file_scans(plan_of, name, pushed):
    assert pushed in plan_of(name)


@pytest.mark.parametrize(
    "name",
    [
        "highest_rate_loan",
        "top_customers_by_profit",
        "most_late_customer",
        "top_late_customers",
    ],
)
def test_top_n_queries_avoid_global_sort(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan
    assert "Exchange SinglePartition" not in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name",
    ["customer_scorecard", "dashboard_totals", "check_foreign_keys", "overdue_loans"],
)
def test_large_tables_are_not_broadcast(plan_of, name):
    assert "BroadcastExchange" not in plan_of(name)


def test_unused_columns_are_pruned(plan_of):
    assert "struct<loan_amount:decimal(18,2),status:string>" in plan_of(
        "total_outstanding"
    )


def test_monthly_statements_scan_each_table_once_for_full_year(spark, example_extract):
    portfolio = Portfolio.from_folder(spark, example_extract)
    months = [date(2024, month, 1) for month in range(1, 13)]
    plan = physical_plan(
        monthly_statements(
            portfolio.loans, portfolio.repayments, portfolio.ledger, months
        )
    )
    assert plan.count("FileScan") == 3
