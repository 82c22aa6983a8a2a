"""Effective annual yield per loan, computed as the internal rate of return of its schedule."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.money import coalesce_zero
from loanlens.sources.portfolio import Portfolio

# Annual growth factors outside this range indicate bad data and are returned as null.
LOWEST_FACTOR = 0.01
HIGHEST_FACTOR = 100.0

_DAYS_PER_YEAR = 365
_MAX_STEPS = 40
# Convergence tolerance on the step size. The remaining error is roughly the step size squared.
_LAST_STEP = 1e-7
_ROUNDING_SLACK = 1 + 1e-10


def loan_effective_yield(book: Portfolio) -> DataFrame:
    """Compute the annual growth factor that discounts each loan's installments to its principal.

    Only positive installments due after the start date are included. They are pre-aggregated by
    due date, so a loan's cash flows fit in one row regardless of installment count, and the solver
    runs entirely within that row.
    """
    schedules = (
        book.schedule.filter(F.col("expected_amount") > 0)
        .groupBy("loan_id", "due_date")
        .agg(
            F.sum("expected_amount").cast("double").alias("amount"),
            F.count("*").alias("n"),
        )
        .groupBy("loan_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("due_date", "amount", "n"))).alias(
                "days"
            )
        )
    )
    cash_flows = F.transform(
        F.filter("days", lambda day: day["due_date"] > F.col("start_date")),
        lambda day: F.struct(
            (F.datediff(day["due_date"], "start_date") / _DAYS_PER_YEAR).alias("years"),
            day["amount"].alias("amount"),
            day["n"].alias("n"),
        ),
    )
    n_flows = F.aggregate(
        "flows", F.lit(0).cast("long"), lambda acc, flow: acc + flow["n"]
    )
    is_solvable = (F.col("loan_amount") > 0) & (F.size("flows") > 0)
    nominal_rate = F.col("interest_rate").cast("double") / 100
    factor = _solve_continuous_rate(
        F.col("flows"), F.col("loan_amount").cast("double"), start=nominal_rate
    )
    return (
        book.loans.join(schedules, "loan_id", "left")
        .withColumn("flows", cash_flows)
        .select(
            "loan_id",
            "interest_rate",
            coalesce_zero(n_flows).alias("n_flows"),
            F.when(is_solvable, factor).alias("yield_factor"),
        )
    )


def _solve_continuous_rate(
    cash_flows: Column, principal: Column, start: Column
) -> Column:
    """Solve ln(present value) = ln(principal) for the continuous rate and return exp(rate).

    Uses Newton's method. The function is convex, decreasing and nearly linear, so the method
    converges from any initial guess in a few iterations. The query fails if it has not converged
    within ``_MAX_STEPS``.
    """

    def make_state(rate: Column, previous_rate: Column) -> Column:
        return F.struct(rate.alias("rate"), previous_rate.alias("before"))

    def has_converged(state: Column) -> Column:
        return F.abs(state["rate"] - state["before"]) < _LAST_STEP

    def update_state(state: Column, _iteration: Column) -> Column:
        rate = state["rate"]
        return F.when(has_converged(state), state).otherwise(
            make_state(rate + _newton_step(cash_flows, principal, rate), rate)
        )

    def to_growth_factor(state: Column) -> Column:
        factor = F.exp(state["rate"])
        min_factor = LOWEST_FACTOR / _ROUNDING_SLACK
        max_factor = HIGHEST_FACTOR * _ROUNDING_SLACK
        error = F.raise_error(f"a yield was not found within {_MAX_STEPS} steps")
        return F.when(~has_converged(state), error).when(
            factor.between(min_factor, max_factor), factor
        )

    iterations = F.sequence(F.lit(1), F.lit(_MAX_STEPS))
    return F.aggregate(
        iterations, make_state(start, start + 1), update_state, to_growth_factor
    )


def _newton_step(cash_flows: Column, principal: Column, rate: Column) -> Column:
    # Discount to the most heavily weighted date so every exponent is <= 0, avoiding overflow.
    reference_time = F.element_at(cash_flows, F.when(rate >= 0, 1).otherwise(-1))[
        "years"
    ]

    def make_totals(value: Column, time_weighted_value: Column) -> Column:
        return F.struct(value.alias("value"), time_weighted_value.alias("timed_value"))

    def add_cash_flow(acc: Column, flow: Column) -> Column:
        discounted = flow["amount"] * F.exp(rate * (reference_time - flow["years"]))
        return make_totals(
            acc["value"] + discounted, acc["timed_value"] + discounted * flow["years"]
        )

    def compute_step(acc: Column) -> Column:
        residual = F.log(acc["value"] / principal) - rate * reference_time
        return residual * acc["value"] / acc["timed_value"]

    return F.aggregate(
        cash_flows, make_totals(F.lit(0.0), F.lit(0.0)), add_cash_flow, compute_step
    )
