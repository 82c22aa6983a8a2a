"""Tests of built-in queries on a synthetic edge-case portfolio against hand-computed results."""

import pytest

from loanlens import Portfolio
from loanlens.operators.anomalies import implausible_interest
from tests.support import normalize_rows, write_extract

FIRST, SECOND, THIRD = (f"2025-09-0{day} 08:00:00" for day in (1, 2, 3))
LOAN_TERMS = (1, "personal", 300, 12, "2025-06-15", "2025-09-30")


@pytest.fixture(scope="module")
def extract(tmp_path_factory):
    return write_extract(
        tmp_path_factory.mktemp("edges"),
        bank_customers=[
            (1, "An", "1995-12-31", "A"),
            (2, "Bo"),
            (3, "Cy", "2000-01-01", "A"),
        ],
        bank_loan_accounts=[
            (1, *LOAN_TERMS, "active"),
            (2, 2, None, 200, 6, "2025-07-20", "2025-08-31", "closed"),
            (3, 9, "personal", 100, 0, "2025-07-01", "2025-12-07", "overdue"),
            (4, 1, "personal", 100, 12, "2025-07-31", "2025-09-15", "prepaid"),
        ],
        bank_loan_schedule=[
            (1, 1, 1, "2025-07-01", 100),
            (2, 1, 2, "2025-08-01", 100),
            (3, 1, 2, "2025-09-30", 100),
            (4, 2, 2, "2025-08-31", 200),
            (5, 4, 1, "2025-09-15", 100),
        ],
        bank_repayments=[
            (1, 1, "2025-08-01", 60, True, False, 1),
            (2, 1, "2025-08-01", 60, True, False, 1),
            (3, 1, "2025-08-20", -20, None, False, None),
            (4, 1, "2025-09-01", 30, True, False, 4),
            (5, 2, "2025-06-30", 50, True, False, 4),
            (6, 3, "2025-10-02", 10, False, False, None),
            (7, 4, "2025-09-01", 130, False, False, 5),
        ],
        bank_penalties=[
            (1, 1, 1, 5, "late_fee", "2025-08-02"),
            (2, 1, 1, 7, "late_fee", "2025-08-30"),
            (3, 2, None, 3, None, None),
            (4, 2, 77, 4, "x" * 51, "2025-09-05"),
        ],
        bank_transactions=[
            (1, 1, "disbursement", 300, "2025-09-26"),
            (2, 1, "repayment", 60, "2025-08-01"),
            (3, 1, "penalty", 12, "2025-08-31"),
            (4, 2, "penalty", 3, None),
            (5, 2, "disbursement", 200, None),
            (6, 4, "disbursement", 100, "2025-09-27"),
            (7, 4, "repayment", 130, "2025-09-29"),
            (8, 1, "interest", 81, "2025-09-30"),
            (9, 2, "interest", 1, "2025-09-29"),
            (10, 99, "Repayment", 1, "2025-09-01"),
        ],
        loan_resolutions=[
            (1, 1, "recovery", 10, "2025-07-01"),
            (2, 1, "write_off", 100, "2025-08-31"),
            (3, 3, "write_off", 100, "2025-08-01"),
            (4, 3, "recovery", 40, "2025-09-30"),
            (5, 3, "recovery", 5, "2025-10-01"),
            (6, 2, "recovery", 9, "2025-09-01"),
            (7, 99, "write_off", 9, "2025-09-01"),
        ],
        customer_intake=[(1, None)],
        loan_intake=[
            (1, None, '{"interest_rate": "999.995"}'),
            (2, 9, '{"interest_rate": 999.994}'),
        ],
        repayment_feed=[(7, None, "2025-09-01", 1, False, False, None, 1, FIRST)] * 2,
        loan_changes=[
            (1, FIRST, 1, *LOAN_TERMS, "active"),
            (3, THIRD, 1, *LOAN_TERMS, "closed"),
            (2, SECOND, 1, *LOAN_TERMS, None),
            (4, THIRD, 5, *LOAN_TERMS, None),
        ],
    )


# For larger results, expected values were computed only for rows matching these filters.
RESULT_FILTERS = {
    "portfolio_daily_outstanding": "balance_date >= '2025-09-25'",
    "dashboard_totals": "rollup_level IN (3, 6, 7)",
    "interest_income_forecast": "loan_type = 'personal' AND month = '2025-10'",
    "customer_statements": "customer_id != 1",
}


def test_detects_misplaced_decimal_point_among_small_interest_entries(spark, tmp_path):
    amounts = [0, *[0.1] * 50, 1.9, 10]
    write_extract(
        tmp_path,
        bank_loan_accounts=[(1, *LOAN_TERMS, "active")],
        bank_transactions=[
            (i, 1, "interest", amount) for i, amount in enumerate(amounts)
        ],
    )
    anomalies_df = implausible_interest(Portfolio.from_folder(spark, str(tmp_path)))
    assert normalize_rows(anomalies_df, "amount") == [(10,)]
