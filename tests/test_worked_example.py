"""Tests against hand-computed results, to catch logic errors shared by a query and its SQL."""

from datetime import date, datetime
from functools import partial

import pytest

from loanlens import Portfolio
from loanlens.operators import (
    behaviour,
    exposure,
    income,
    measures,
    risk,
    rules,
    servicing,
    views,
)
from loanlens.sources.tables import REPAYMENT_FEED
from tests.example import NOON, NOON_TEXT
from tests.support import normalize_rows, collect_rows


@pytest.fixture(scope="module")
def book(spark, example_extract):
    return Portfolio.from_folder(spark, example_extract)


CASES = {
    "prepaid is open and null is not": (exposure.active_borrowers, [(3,)]),
    "ages are calendar years, truncated": (
        partial(exposure.avg_age_by_loan_type, as_of=NOON),
        [("mortgage", 30), ("personal", 40)],
    ),
    "most loans": (exposure.top_borrower_by_loan_count, [(1, "An", 2, 6000)]),
    "repayments leave the outstanding principal alone": (
        exposure.total_outstanding,
        [(11000,)],
    ),
    "principal by type": (
        exposure.outstanding_by_loan_type,
        [("business", 3000), ("mortgage", 5000), ("personal", 3000)],
    ),
    "largest exposures": (
        partial(exposure.top_customers_by_outstanding, n=2),
        [(1, "An", 6000), (3, "Chi", 3000)],
    ),
    "new year's day is the next year": (
        partial(income.interest_collected, year=2024),
        [(35,)],
    ),
    "the lower id wins a tie": (income.highest_rate_loan, [(1, 12)]),
    "monthly interest is a mean of means": (income.avg_monthly_interest, [(10,)]),
    "the trailing year includes its first day": (
        partial(income.trailing_penalties, as_of=NOON),
        [(11,)],
    ),
    "a month without interest has no row": (
        income.monthly_net_interest,
        [(2024, 2, 30), (2024, 3, -95), (2025, 1, 300)],
    ),
    "a type without interest has no margin": (
        income.interest_margin_by_loan_type,
        [("mortgage", 300, 9000, 3.33), ("personal", 35, 3000, 1.17)],
    ),
    "penalties lower profit": (income.top_customers_by_profit, [(1, "An", 134.99)]),
    "rate cut": (income.rate_cut_impact, [(300, 90, 30)]),
    "a null flag is not on time": (behaviour.pct_on_time_loans, [(50,)]),
    "a null flag is not late": (behaviour.pct_loans_with_late, [(25,)]),
    "a late payment counts per penalty": (
        behaviour.most_late_customer,
        [(1, "An", 2, 200.01)],
    ),
    "a late payment counts once on request": (
        partial(behaviour.most_late_customer, count_once=True),
        [(1, "An", 1, 200.01)],
    ),
    "gaps of 33 and 4 days": (behaviour.avg_days_late, [(18,)]),
    "only the linked gap": (partial(behaviour.avg_days_late, match="linked"), [(4,)]),
    "share repaid early": (behaviour.prepaid_pct_repaid, [(39.9875,)]),
    "31 days past maturity count and 30 do not": (
        partial(risk.overdue_ratio, as_of=NOON),
        [(pytest.approx(500 / 9),)],
    ),
    "no birth date is the oldest band": (
        partial(risk.overdue_by_age_group, as_of=NOON),
        [("30-50", 5000, 6000, 83.33), ("<30", 0, 4000, 0), (">50", 3000, 5500, 54.55)],
    ),
    "every status is in the overdue base": (
        risk.overdue_by_loan_type,
        [
            ("business", 3000, 3500, 85.71),
            ("mortgage", 5000, 9000, 55.56),
            ("personal", 0, 3000, 0),
        ],
    ),
    "interest per customer": (
        partial(measures.total_interest_paid, year=2025),
        [(1, 300), (2, 0), (3, 0), (4, 0), (5, 0)],
    ),
    "scorecard": (
        partial(measures.customer_scorecard, year=2024),
        [(1, 35, 200.01, 0, 18.5, 33.33), (2, 0, 0, 0, 0, 100)]
        + [(customer_id, 0, 0, 0, 0, 0) for customer_id in (3, 4, 5)],
    ),
    "top late customers count each payment once": (
        partial(measures.top_late_customers, n=10, year=2024),
        [(1, "An", 1)],
    ),
    "penalties by month": (
        views.penalty_analysis,
        [("personal", 2024, 3, 100, 1), ("personal", 2024, 4, 100.01, 1)],
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_analysis(book, case):
    analysis, expected = CASES[case]
    assert normalize_rows(analysis(book)) == expected


def test_ranked_results_are_sorted(book):
    assert collect_rows(exposure.top_customers_by_outstanding(book), "customer_id") == [
        (1,),
        (3,),
        (2,),
    ]
    assert collect_rows(income.monthly_net_interest(book), "tran_date") == [
        (2,),
        (3,),
        (1,),
    ]
    overdue_pcts = collect_rows(risk.overdue_by_loan_type(book), "pct_overdue")
    assert overdue_pcts == sorted(overdue_pcts, reverse=True)


def test_summary_counts_loan_per_penalty_unless_count_once_is_set(book):
    assert normalize_rows(views.customer_loan_summary(book))[0] == (
        1,
        "An",
        7000,
        540,
        200.01,
    )
    deduplicated_df = views.customer_loan_summary(book, count_once=True)
    assert normalize_rows(deduplicated_df)[0] == (1, "An", 6000, 420, 200.01)


def test_loan_due_today_is_overdue_only_after_midnight(book):
    def get_overdue_rows(as_of):
        return normalize_rows(
            views.overdue_loans(book, as_of), "loan_id", "days_overdue"
        )

    assert get_overdue_rows(NOON) == [(1, 0), (2, 31), (5, 30)]
    assert get_overdue_rows(datetime(2025, 9, 30)) == [(2, 31), (5, 30)]


def test_daily_balance_includes_days_without_principal_change(book):
    rows = normalize_rows(views.daily_balance(book))
    assert len(rows) == 7
    assert {(1, 1, "2024-02-01", -500, 2), (1, 1, "2024-03-05", 0, 2)} <= set(rows)


def test_closure_allows_missing_schedule_but_not_null_status(book):
    assert normalize_rows(servicing.closure_decisions(book), "loan_id", "outcome") == [
        (1, "closed"),
        (2, "not_fully_paid"),
        (3, "already_settled"),
        (4, "already_settled"),
        (5, "closed"),
        (6, "not_fully_paid"),
    ]


def test_prepayment_fee_rounds_half_up_and_applies_only_before_due_date(book):
    def get_prepaid_decisions(as_of):
        decisions_df = servicing.prepayment_decisions(book, as_of).filter(
            "outcome != 'not_prepaid'"
        )
        return normalize_rows(decisions_df, "loan_id", "penalty_amount", "outcome")

    assert get_prepaid_decisions(NOON) == [(3, 24.01, "applied")]
    assert get_prepaid_decisions(datetime(2026, 1, 1)) == [(3, None, "not_eligible")]


def test_opening_balance_does_not_carry_forward_previous_closing_balance(book):
    months = [date(2024, 2, 17), date(2024, 3, 31), date(2024, 5, 1)]
    statements_df = servicing.monthly_statements(
        book.loans, book.repayments, book.ledger, months
    )
    assert statements_df.count() == 18
    assert normalize_rows(statements_df.filter("loan_id = 1")) == [
        (1, "2024-02", 1000, 500, 30, 0, 530),
        (1, "2024-03", 500, 500, 5, 100, 105),
        (1, "2024-05", 0, 0, 0, 0, 0),
    ]


def test_payments_in_skipped_month_reduce_next_opening_balance(book):
    months = [date(2024, 1, 1), date(2024, 3, 1)]
    statements_df = servicing.monthly_statements(
        book.loans, book.repayments, book.ledger, months
    )
    assert normalize_rows(statements_df.filter("loan_id = 1"), "opening_balance") == [
        (500,),
        (1000,),
    ]


def test_only_payments_over_30_days_late_mark_loans_overdue_even_if_closed(book):
    marked_df = rules.mark_overdue(
        book.loans, book.table(REPAYMENT_FEED), book.schedule
    )
    updated_df = marked_df.withColumnRenamed("new_status", "status")
    assert normalize_rows(rules.audit_status_changes(book.loans, updated_df, NOON)) == [
        (1, "active", "overdue", NOON_TEXT),
        (4, "closed", "overdue", NOON_TEXT),
    ]


def test_penalty_of_exactly_10_percent_does_not_trigger_alert(book):
    alerts_df = rules.high_penalty_alerts(book.penalties, book.loans)
    assert normalize_rows(alerts_df, "penalty_id", "alert_message") == [
        (
            2,
            "Penalty exceeds 10% of loan principal. Penalty: 100.01 / Loan principal: 1000.00",
        )
    ]
