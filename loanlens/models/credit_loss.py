"""Lifetime expected credit loss (ECL) of loans in repayment, for bad-debt provisions.

Uses the roll-rate model that is common in IFRS 9 provisioning:

1. Count monthly transitions between aging bands, default (over 90 days past due) and prepayment.
   Loans are grouped by product, borrower age and whether they had incurred a penalty.
2. Apply the transition rates as a Markov chain to get the cumulative probability of default (PD)
   for each future month.
3. Estimate loss given default (LGD) from recoveries on defaulted loans.
4. Weight each unpaid installment by the probability that the loan defaults before paying it,
   discount it at the loan's rate, and multiply by LGD.

Steps 1, 3 and 4 scan the whole portfolio. Step 2 works on a table of counts whose size depends
only on the number of groups and bands.
"""

from datetime import date, datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.dates import (
    month_end,
    month_range,
    month_start,
    calendar_months_between,
)
from loanlens.functions.lending import (
    AGE_GROUPS,
    BUSINESS,
    MORTGAGE,
    PERSONAL,
    PREPAID,
    age_group,
    aging_band,
    is_in_repayment,
)
from loanlens.functions.money import TOTAL, coalesce_zero, sum_where
from loanlens.operators.aging import days_past_due_on
from loanlens.operators.rollups import due_per_loan, paid_per_loan
from loanlens.plans.concurrency import run_concurrently
from loanlens.plans.joins import lookup
from loanlens.plans.lineage import materialize
from loanlens.plans.unions import union_by_name
from loanlens.sources.portfolio import Portfolio
from loanlens.sources.tables import SCHEDULE

# Risk groups combine product (these, plus one for all others), age band and a penalty flag.
PRODUCTS = (PERSONAL, MORTGAGE, BUSINESS)
N_PRODUCTS = len(PRODUCTS) + 1
N_GROUPS = N_PRODUCTS * len(AGE_GROUPS) * 2

# States 0 to 3 are the aging bands up to 90 days. The other two are absorbing states.
N_BANDS = 4
DEFAULTED = 4
SETTLED_EARLY = 5
N_STATES = 6

# An installment counts as lost if the loan is in default this many months after its due date.
_MONTHS_TO_DEFAULT = 3
# Weight, in observations, of the portfolio-wide prior used to smooth each group's rates.
_PRIOR_CASES = 25
# Used when the portfolio has no observed defaults: the Basel foundation LGD for unsecured claims.
_FALLBACK_LGD = 0.45


def expected_credit_loss(
    portfolio: Portfolio,
    as_of: datetime,
    history_months: int = 24,
    workout_months: int = 6,
) -> DataFrame:
    """Return the expected credit loss and its components for each loan in repayment.

    exposure is the present value of the unpaid installments. pd_12m and pd_lifetime are default
    probabilities, and lgd is the loss given default. stage is 1 up to 30 days past due, 2 up to 90
    days, and 3 in default. The model is fitted on the last ``history_months``, and estimates
    recoveries from defaults that are at least ``workout_months`` old. A loan without a schedule
    owes its principal at maturity, and is past due from then on.
    """
    if not 0 <= workout_months < history_months:
        raise ValueError("the history must be longer than the workout period")
    portfolio, as_of_date = _with_maturity_installments(portfolio), as_of.date()
    last_full_month = month_start(as_of_date + timedelta(days=1), -1)
    months = month_range(month_start(last_full_month, -history_months), last_full_month)
    history = materialize(
        _build_delinquency_history(
            portfolio, [month_end(month) for month in months], as_of_date
        )
    )
    loans_in_repayment = history.filter(is_in_repayment())

    transition_counts, lgd_by_product, unpaid = run_concurrently(
        history.sparkSession,
        lambda: _count_transitions(history, months),
        lambda: _estimate_lgd(
            portfolio, history, months[: len(months) - workout_months], as_of_date
        ),
        lambda: materialize(
            _unpaid_by_month(portfolio, loans_in_repayment, as_of_date)
        ),
    )
    max_months_ahead = unpaid.agg(F.max("months_ahead")).first()[0] or 0
    curves = outcome_curves(
        transition_counts, max(max_months_ahead + _MONTHS_TO_DEFAULT, 12)
    )
    return _compute_provisions(
        loans_in_repayment, unpaid, curves, lgd_by_product, as_of_date
    )


def outcome_curves(transition_counts: np.ndarray, horizon: int) -> np.ndarray:
    """Project state probabilities [month, group, band, state] from counts [group, band, state].

    A band with no observations is assumed to roll forward to the next.
    """
    pooled_counts = transition_counts.sum(axis=0)
    band_totals = pooled_counts.sum(axis=1, keepdims=True)
    prior = np.where(
        band_totals > 0,
        pooled_counts / np.maximum(band_totals, 1),
        np.eye(N_BANDS, N_STATES, k=1),
    )
    smoothed_counts = transition_counts + _PRIOR_CASES * prior
    transition_matrices = np.tile(np.eye(N_STATES), (len(transition_counts), 1, 1))
    transition_matrices[:, :N_BANDS] = smoothed_counts / smoothed_counts.sum(
        axis=2, keepdims=True
    )

    probabilities = [
        np.tile(np.eye(DEFAULTED + 1, N_STATES), (len(transition_counts), 1, 1))
    ]
    for _ in range(horizon):
        probabilities.append(probabilities[-1] @ transition_matrices)
    return np.clip(probabilities, 0, 1)


def _with_maturity_installments(portfolio: Portfolio) -> Portfolio:
    """Add one installment for the full principal at maturity to each loan without a schedule."""
    scheduled_ids = portfolio.schedule.select("loan_id").distinct()
    unscheduled_loans = portfolio.loans.join(scheduled_ids, "loan_id", "left_anti")
    principal = F.col("loan_amount").alias("expected_amount")
    installments = materialize(
        unscheduled_loans.select("loan_id", "due_date", principal)
    )
    return portfolio.with_table(
        SCHEDULE, union_by_name([portfolio.schedule, installments])
    )


def _delinquency_band(days_past_due: Column) -> Column:
    return F.least(F.ceil(coalesce_zero(days_past_due) / 30), F.lit(DEFAULTED)).cast(
        "int"
    )


def _risk_group(as_of_date: Column) -> Column:
    """Return the index of the loan's risk group on ``as_of_date``."""
    has_penalty = coalesce_zero((F.col("first_fined") <= as_of_date).cast("int"))
    return (F.col("product") * len(AGE_GROUPS) + F.col("age_band")) * 2 + has_penalty


def _build_delinquency_history(
    portfolio: Portfolio, month_ends: list[date], as_of_date: date
) -> DataFrame:
    """Return loans with risk attributes and days past due at each month end and ``as_of_date``."""
    last_payments = (
        portfolio.repayments.filter(F.col("repayment_date") <= as_of_date)
        .groupBy("loan_id")
        .agg(F.max("repayment_date").alias("last_paid"))
    )
    first_penalties = (
        portfolio.penalties.filter(F.col("penalty_amount") > 0)
        .groupBy("loan_id")
        .agg(F.min("applied_date").alias("first_fined"))
    )
    # The source data has no prepayment date, so use the last payment as the settlement date.
    settled_on = F.when(
        F.col("status") == PREPAID, F.coalesce("last_paid", "start_date")
    )
    return (
        lookup(
            portfolio.loans,
            portfolio.customers.select("customer_id", "dob"),
            "customer_id",
            "left",
        )
        .join(
            days_past_due_on(portfolio, sorted({*month_ends, as_of_date})),
            "loan_id",
            "left",
        )
        .join(last_payments, "loan_id", "left")
        .join(first_penalties, "loan_id", "left")
        .withColumns(
            {
                "product": coalesce_zero(
                    F.array_position(F.lit(list(PRODUCTS)), F.col("loan_type"))
                ),
                "age_band": F.array_position(
                    F.lit(list(AGE_GROUPS)), age_group(as_of_date)
                )
                - 1,
                "settled_on": settled_on,
            }
        )
        .drop("dob", "last_paid")
    )


def _monthly_transitions(history: DataFrame, months: list[date]) -> DataFrame:
    """Return one row per loan and month, for loans open and not in default at month start."""
    step = F.col("step")
    opening_date = F.col("opened")
    closing_date = F.col("closed")
    closing_band = _delinquency_band(F.get("days_past_due", step))
    state = F.when(F.col("settled_on") <= closing_date, SETTLED_EARLY).otherwise(
        closing_band
    )
    return (
        history.withColumn(
            "step", F.explode(F.sequence(F.lit(1), F.lit(len(months) - 1)))
        )
        .withColumn("opened", F.last_day(F.add_months(F.lit(months[0]), step - 1)))
        .withColumn("closed", F.last_day(F.add_months(F.lit(months[0]), step)))
        .withColumn("band", _delinquency_band(F.get("days_past_due", step - 1)))
        .withColumn("state", state)
        .filter((F.col("start_date") <= opening_date) & (F.col("band") < DEFAULTED))
        .filter((F.col("due_date") > opening_date) | (F.col("band") > 0))
        .filter(F.col("settled_on").isNull() | (F.col("settled_on") > opening_date))
    )


def _count_transitions(history: DataFrame, months: list[date]) -> np.ndarray:
    transitions = (
        _monthly_transitions(history, months)
        .groupBy(_risk_group(F.col("opened")), "band", "state")
        .count()
    )
    counts = np.zeros((N_GROUPS, N_BANDS, N_STATES))
    for group, band, state, count in transitions.collect():
        counts[group, band, state] = count
    return counts


def _estimate_lgd(
    portfolio: Portfolio, history: DataFrame, months: list[date], as_of_date: date
) -> list[float]:
    """Estimate LGD per product as the smoothed mean unrecovered share of defaulted balances."""
    defaults = (
        _monthly_transitions(history, months)
        .filter(F.col("state") == DEFAULTED)
        .groupBy("loan_id", "product", "settled_on")
        .agg(F.min("closed").alias("defaulted_on"))
    )
    monthly_payments = (
        portfolio.repayments.filter(F.col("repayment_date") <= as_of_date)
        .groupBy(
            "loan_id",
            F.last_day(F.greatest("repayment_date", F.lit(months[0]))).alias("by"),
        )
        .agg(F.sum("repayment_amount").alias("paid"))
    )
    amount_owed = F.col("total_due") - F.col("paid_before")
    recovery_rate = F.least(
        F.greatest(F.col("paid_since") / amount_owed, F.lit(0)), F.lit(1)
    )
    loss_rate = F.when(
        F.col("settled_on").isNull(), 1 - recovery_rate.cast("double")
    ).otherwise(0.0)
    product_totals = (
        defaults.join(monthly_payments, "loan_id", "left")
        .groupBy("loan_id", "product", "settled_on")
        .agg(
            sum_where(F.col("by") <= F.col("defaulted_on"), "paid").alias(
                "paid_before"
            ),
            sum_where(F.col("by") > F.col("defaulted_on"), "paid").alias("paid_since"),
        )
        .join(
            due_per_loan(portfolio.schedule.filter(F.col("due_date") <= as_of_date)),
            "loan_id",
        )
        .filter(amount_owed > 0)
        .groupBy("product")
        .agg(F.count("*"), F.sum(loss_rate))
    )
    default_counts, loss_rate_sums = np.zeros((2, N_PRODUCTS))
    for product, count, loss_rate_sum in product_totals.collect():
        default_counts[product], loss_rate_sums[product] = count, loss_rate_sum
    pooled_lgd = (
        loss_rate_sums.sum() / default_counts.sum()
        if default_counts.any()
        else _FALLBACK_LGD
    )
    return (
        (loss_rate_sums + _PRIOR_CASES * pooled_lgd) / (default_counts + _PRIOR_CASES)
    ).tolist()


def _unpaid_by_month(
    portfolio: Portfolio, loans: DataFrame, as_of_date: date
) -> DataFrame:
    """Return (loan_id, months_ahead, unpaid), net of payments to date. Arrears are month 0."""
    months_ahead = F.greatest(
        calendar_months_between("due_date", F.lit(as_of_date)), F.lit(0)
    )
    scheduled = portfolio.schedule.groupBy(
        "loan_id", months_ahead.alias("months_ahead")
    ).agg(F.sum("expected_amount").alias("due"))
    payment_totals = paid_per_loan(
        portfolio.repayments.filter(F.col("repayment_date") <= as_of_date)
    )
    cumulative_window = Window.partitionBy("loan_id").orderBy("months_ahead")
    cumulative_unpaid = F.sum("due").over(cumulative_window) - coalesce_zero(
        "total_paid"
    )
    return (
        loans.join(scheduled, "loan_id")
        .join(payment_totals, "loan_id", "left")
        .select(
            "loan_id", "months_ahead", F.least("due", cumulative_unpaid).alias("unpaid")
        )
        .filter(F.col("unpaid") > 0)
    )


def _compute_provisions(
    loans: DataFrame,
    unpaid: DataFrame,
    curves: np.ndarray,
    lgd_by_product: list[float],
    as_of_date: date,
) -> DataFrame:
    """Compute each loan's expected loss using the PD curve of its risk group and aging band."""
    curve_table = loans.sparkSession.createDataFrame(
        [
            (
                group,
                band,
                *curves[:, group, band, [DEFAULTED, SETTLED_EARLY]].T.tolist(),
            )
            for group, band in np.ndindex(curves.shape[1:3])
        ],
        "group long, band int, defaulted_by array<double>, settled_by array<double>",
    )
    current_dpd = coalesce_zero(F.try_element_at("days_past_due", F.lit(-1)))
    loan_snapshot = loans.select(
        "loan_id",
        "customer_id",
        "loan_type",
        "interest_rate",
        current_dpd.alias("days_past_due"),
        _risk_group(F.lit(as_of_date)).alias("group"),
        _delinquency_band(current_dpd).alias("band"),
        F.lit(lgd_by_product)[F.col("product")].alias("lgd"),
    )
    compounding_factor = (
        1 + F.greatest(F.col("interest_rate").cast("double"), F.lit(0.0)) / 1200
    )
    present_value = F.col("unpaid").cast("double") / F.pow(
        compounding_factor, "months_ahead"
    )
    pd_horizon = F.col("months_ahead") + _MONTHS_TO_DEFAULT
    cumulative_pd = F.get("defaulted_by", pd_horizon)
    pd_12m = F.get("defaulted_by", F.when(pd_horizon > 12, 12).otherwise(pd_horizon))
    days_past_due = F.col("days_past_due")
    return (
        loan_snapshot.join(unpaid, "loan_id", "left")
        .join(F.broadcast(curve_table), ["group", "band"])
        .groupBy("loan_id", "customer_id", "loan_type", "days_past_due", "lgd")
        .agg(
            coalesce_zero(F.sum(present_value)).cast(TOTAL).alias("exposure"),
            coalesce_zero(F.max(pd_12m)).alias("pd_12m"),
            coalesce_zero(F.max(cumulative_pd)).alias("pd_lifetime"),
            coalesce_zero(F.max(F.get("settled_by", F.col("months_ahead")))).alias(
                "prepayment_chance"
            ),
            coalesce_zero(F.sum(present_value * cumulative_pd)).alias("at_risk"),
        )
        .select(
            "loan_id",
            "customer_id",
            "loan_type",
            aging_band(days_past_due).alias("band"),
            F.when(days_past_due <= 30, 1)
            .when(days_past_due <= 90, 2)
            .otherwise(3)
            .alias("stage"),
            "exposure",
            "pd_12m",
            "pd_lifetime",
            "prepayment_chance",
            "lgd",
            (F.col("at_risk") * F.col("lgd")).cast(TOTAL).alias("expected_loss"),
        )
    )
