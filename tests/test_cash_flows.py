"""Tests comparing amortization and yields with iterative reference implementations."""

from collections import defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from loanlens import Portfolio
from loanlens.operators import yields
from loanlens.operators.amortization import amortize_schedule
from loanlens.operators.yields import loan_effective_yield
from tests.support import normalize_rows, collect_rows, write_extract

CENT = Decimal("0.01")
START = date(2024, 1, 1)


def make_portfolio(spark, folder, loans):
    """Build a portfolio from {loan_id: (principal, rate, [(days after START, amount), ...])}."""
    installments = [
        (loan_id, *flow) for loan_id, terms in loans.items() for flow in terms[2]
    ]
    write_extract(
        folder,
        bank_loan_accounts=[
            (loan_id, 1, None, *loans[loan_id][:2], START, START) for loan_id in loans
        ],
        bank_loan_schedule=[
            (schedule_id, loan_id, 1, START + timedelta(days), amount)
            for schedule_id, (loan_id, days, amount) in enumerate(installments)
        ],
    )
    return Portfolio.from_folder(spark, str(folder))


def collect_schedules(portfolio):
    by_loan = defaultdict(list)
    for installment in portfolio.schedule.orderBy("due_date", "schedule_id").collect():
        by_loan[installment.loan_id].append(installment)
    return [(loan, by_loan[loan.loan_id]) for loan in portfolio.loans.collect()]


def expected_amortization(portfolio):
    for loan, installments in collect_schedules(portfolio):
        balance = loan.loan_amount
        for row in installments:
            interest = (balance * loan.interest_rate / 1200).quantize(
                CENT, ROUND_HALF_UP
            )
            principal = max(min(row.expected_amount - interest, balance), 0)
            yield row.schedule_id, loan.loan_id, balance, interest, principal, balance - principal
            balance -= principal


@pytest.mark.parametrize("leg_installments", [100, 50_000])
def test_long_schedule_amortization_is_independent_of_chunk_size(
    spark, tmp_path, leg_installments
):
    def make_daily_schedule(*amounts):
        return list(enumerate(amounts))

    portfolio = make_portfolio(
        spark,
        tmp_path,
        {
            1: (100_000, 7.35, make_daily_schedule(*[700] * 350)),
            2: (1_000, 12, make_daily_schedule(*[300] * 5_000)),
            3: (1_000, 12, make_daily_schedule(*[10] * 450, 500, *[1] * 449, 20)),
            4: (-1_000.5, 12, make_daily_schedule(5, -5)),
            5: (
                "9999999999999999.99",
                999.99,
                make_daily_schedule("9999999999999999.99", 1),
            ),
            6: (500, 0, [(0, 1)] * 101),
        },
    )
    amortized = collect_rows(amortize_schedule(portfolio, leg_installments))
    assert sorted(amortized) == sorted(expected_amortization(portfolio))


def test_known_yields_and_range_boundaries(spark, tmp_path):
    portfolio = make_portfolio(
        spark,
        tmp_path,
        {
            1: (100, 0, [(365, 56), (365, 56), (0, 999), (40, -5)]),
            2: (100, 0, [(365, 1)]),
            3: (100, 0, [(365, 10_000)]),
            4: (100, 0, [(365, 0.99)]),
            5: (100, 0, [(1, 1_000_000)]),
            6: (0, 0, [(365, 5)]),
            7: (100, 0, []),
            8: (100, 0, [(1, 50), (2_500_000, 50)]),
        },
    )
    expected_factors = [1.12, 0.01, 100, None, None, None, None, 1]
    expected_flow_counts = [2, 1, 1, 1, 1, 1, 0, 2]
    actual = normalize_rows(
        loan_effective_yield(portfolio), "loan_id", "n_flows", "yield_factor"
    )
    assert [row[1:] for row in actual] == list(
        zip(expected_flow_counts, map(pytest.approx, expected_factors))
    )


@pytest.mark.parametrize("extract", ["sample_extract", "awkward_extract"])
def test_yields_match_bisection(spark, request, extract):
    def solve_by_bisection(loan, installments):
        flows = [
            ((row.due_date - loan.start_date).days / 365, float(row.expected_amount))
            for row in installments
            if row.expected_amount > 0 and row.due_date > loan.start_date
        ]

        def npv(factor):
            return sum(amount / factor**years for years, amount in flows) - float(
                loan.loan_amount
            )

        low, high = 0.01, 100
        if loan.loan_amount <= 0 or npv(low) < 0 or npv(high) > 0:
            return None
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if npv(middle) > 0 else (low, middle)
        return low

    portfolio = Portfolio.from_folder(spark, request.getfixturevalue(extract))
    expected = {
        loan.loan_id: solve_by_bisection(loan, rows)
        for loan, rows in collect_schedules(portfolio)
    }
    actual = dict(
        collect_rows(loan_effective_yield(portfolio), "loan_id", "yield_factor")
    )
    assert actual == {
        loan_id: f and pytest.approx(f, rel=1e-8) for loan_id, f in expected.items()
    }


def test_yield_raises_when_solver_does_not_converge(
    spark, example_extract, monkeypatch
):
    monkeypatch.setattr(yields, "_MAX_STEPS", 1)
    with pytest.raises(Exception, match="not found within 1 steps"):
        loan_effective_yield(Portfolio.from_folder(spark, example_extract)).collect()
