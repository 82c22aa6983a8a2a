"""Tests for the registered SQL views and functions."""

from uuid import uuid4

import pytest

from loanlens import Portfolio
from loanlens.jobs.aggregates import build_penalty_analysis
from loanlens.operators import measures
from loanlens.plans.sizing import estimated_bytes
from loanlens.sources.tables import CORE_TABLES, CUSTOMERS, LOANS
from loanlens.sql import register_all, register_stored
from tests.example import NOON
from tests.support import (
    assert_same_rows,
    create_df,
    physical_plan,
    normalize_rows,
    get_operator_row_counts,
    settings,
    write_extract,
)


def test_functions_accept_literals_and_return_zero_for_unknown_keys(
    spark, example_extract
):
    register_all(Portfolio.from_folder(spark, example_extract), NOON)
    query = """
        SELECT fn_total_interest_paid({0}, 2024), fn_total_penalty_by_type({0}, 'late_fee', 2024),
            fn_avg_interest_rate_by_loan_type({1}), fn_avg_days_late_customer({0}),
            fn_repayment_on_time_ratio({0})
    """
    assert normalize_rows(spark.sql(query.format(1, "'mortgage'"))) == [
        (35, 200.01, 6.5, 18.5, 33.33)
    ]
    assert normalize_rows(spark.sql(query.format(99, "NULL"))) == [(0, 0, 0, 0, 0)]


def test_functions_accept_columns_for_year_and_penalty_type(spark, example_extract):
    register_all(Portfolio.from_folder(spark, example_extract), NOON)
    result_df = spark.sql("""
        SELECT year, fn_total_interest_paid(1, year),
            fn_total_penalty_by_type(1, penalty_type, year)
        FROM VALUES (2024, 'late_fee'), (2024, 'other'), (2025, 'late_fee') AS t(year, penalty_type)
        """)
    assert normalize_rows(result_df) == [
        (2024, 35, 0),
        (2024, 35, 200.01),
        (2025, 300, 0),
    ]


def test_functions_avoid_nested_loop_joins_and_match_dataframe_api(
    spark, awkward_extract
):
    portfolio = Portfolio.from_folder(spark, awkward_extract)
    register_all(portfolio, NOON)
    result_df = spark.sql("""
        SELECT customer_id, fn_total_interest_paid(customer_id, 2024) AS interest_paid,
            fn_total_penalty_by_type(customer_id, 'late_fee', 2024) AS late_fees,
            fn_total_penalty_by_type(customer_id, 'prepayment_fee', 2024) AS prepayment_fees,
            fn_avg_days_late_customer(customer_id) AS avg_days_late,
            fn_repayment_on_time_ratio(customer_id) AS on_time_ratio
        FROM bank_customers
        """)
    assert "NestedLoop" not in physical_plan(result_df)
    assert_same_rows(result_df, measures.customer_scorecard(portfolio, 2024))
    assert_same_rows(
        spark.sql("SELECT * FROM fn_top_late_customers(3, 2025)"),
        measures.top_late_customers(portfolio, 3, 2025),
    )


def test_views_and_stored_tables_are_readable_by_name(spark, example_warehouse):
    example_warehouse.run("build", build_penalty_analysis)
    register_stored(example_warehouse.snapshot(), NOON)
    expected_counts = {
        "vw_customer_loan_summary": 5,
        "vw_overdue_loans": 3,
        "mv_daily_balance": 7,
        "mv_penalty_analysis": 2,
        "bank_alerts": 0,
    }
    assert {
        name: spark.table(name).count() for name in expected_counts
    } == expected_counts
    assert "Aggregate" not in physical_plan(spark.table("mv_penalty_analysis"))


@pytest.mark.parametrize("small", ["both tables", "only the loans", "neither"])
def test_views_register_lazily_and_reflect_later_inserts(spark, example_extract, small):
    database = f"book_{uuid4().hex}"
    example = Portfolio.from_folder(spark, example_extract)
    spark.sql(f"CREATE DATABASE {database}")

    def insert(table, df):
        df.write.mode("append").saveAsTable(f"{database}.{table.name}")

    for table in CORE_TABLES:
        insert(table, example.table(table))
    insert(
        CUSTOMERS, create_df(spark, CUSTOMERS, [(-i, uuid4().hex) for i in range(500)])
    )
    portfolio = Portfolio.from_catalog(spark, database)
    thresholds = {
        "both tables": 10**7,
        "only the loans": estimated_bytes(portfolio.loans),
        "neither": -1,
    }
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(thresholds[small])}
    ):
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", database)
        register_all(portfolio, NOON)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        insert(CUSTOMERS, create_df(spark, CUSTOMERS, [(900, "Newcomer")]))
        loan = (900, 900, None, 1, 1, "2025-01-01", "2026-01-01", "overdue")
        insert(LOANS, create_df(spark, LOANS, [loan]))
        assert (900, "Newcomer") in normalize_rows(
            spark.table("vw_overdue_loans"), "loan_id", "full_name"
        )
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(database)


@pytest.fixture
def many_customers(spark, tmp_path):
    """20,000 customers, each with one loan, installment, late payment, fee and interest entry."""
    ids, event_date = range(20_000), "2024-05-01"
    write_extract(
        tmp_path,
        bank_customers=[(i, "Name") for i in ids],
        bank_loan_accounts=[(i, i) for i in ids],
        bank_loan_schedule=[(i, i, 1, event_date, 1) for i in ids],
        bank_repayments=[(i, i, event_date, 1, True) for i in ids],
        bank_penalties=[(i, i, i, 1, "late_fee", event_date) for i in ids],
        bank_transactions=[(i, i, "interest", 1, event_date) for i in ids],
    )
    register_all(Portfolio.from_folder(spark, str(tmp_path)), NOON)


def test_single_customer_query_filters_before_shuffle(spark, many_customers):
    result_df = spark.sql("""
        SELECT fn_total_interest_paid(7, 2024), fn_total_penalty_by_type(7, 'late_fee', 2024),
            fn_avg_days_late_customer(7), fn_repayment_on_time_ratio(7)
        """)
    assert (
        max(get_operator_row_counts(result_df, "Exchange", "shuffleRecordsWritten"))
        <= 2
    )


def test_large_top_k_limits_rows_before_single_partition_shuffle(spark, many_customers):
    # Above this threshold, Spark no longer optimizes a row_number filter into a top-k.
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "10"}):
        ranking_df = spark.sql("SELECT * FROM fn_top_late_customers(50, 2024)")
        shuffle_counts = get_operator_row_counts(
            ranking_df, "Exchange SinglePartition", "shuffleRecordsWritten"
        )
        assert shuffle_counts == [64 * 50]
        assert normalize_rows(ranking_df, "customer_id") == [(i,) for i in range(50)]
