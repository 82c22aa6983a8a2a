"""Tests comparing sketch-based approximate aggregates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from loanlens.queries.balances import approx_amount_quantiles, approx_paying_borrowers
from tests.support import collect_rows, run_sql


@pytest.fixture(params=["medium_extract", "awkward_extract"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_borrower_counts_are_within_five_percent(spark, folder):
    exact = run_sql(
        folder,
        """
        SELECT strftime(paid_in, '%Y-%m'), len(payers), list_unique(payers),
            list_unique(flatten(list(payers) OVER past_year))
        FROM (
            SELECT date_trunc('month', repayment_date) AS paid_in, list(customer_id) AS payers
            FROM bank_repayments JOIN bank_loan_accounts USING (loan_id) GROUP BY 1
        )
        WINDOW past_year AS (ORDER BY paid_in RANGE INTERVAL 11 MONTH PRECEDING) ORDER BY 1
        """,
    )
    assert sorted(collect_rows(approx_paying_borrowers(spark, folder))) == [
        (
            month,
            n,
            *(pytest.approx(count, rel=0.05, abs=3) for count in borrower_counts),
        )
        for month, n, *borrower_counts in collect_rows(exact)
    ]


def test_quantiles_are_observed_amounts_within_rank_error_bound(spark, folder):
    exact = run_sql(
        folder,
        """
        SELECT loan_type, transaction_type, list(amount ORDER BY amount)
        FROM bank_transactions JOIN bank_loan_accounts USING (loan_id) GROUP BY ALL
        """,
    )
    groups = {
        (loan_type, entry_type): amounts
        for loan_type, entry_type, amounts in collect_rows(exact)
    }
    for row in approx_amount_quantiles(spark, folder).collect():
        amounts = groups.pop((row.loan_type, row.transaction_type))
        assert (row.n, row.min_amount, row.max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        assert row.p50 <= row.p90 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lower_rank = bisect_left(amounts, estimate)
            upper_rank = bisect_right(amounts, estimate)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.001) * row.n + 1
                and upper_rank >= (quantile - 0.001) * row.n - 1
            )
    assert not groups
