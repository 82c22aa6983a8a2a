"""Tests for model accuracy on held-out data and for data leakage."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanlens import Portfolio
from loanlens.functions.dates import month_end, month_start
from loanlens.models import credit_loss, scoring, segments
from loanlens.operators.aging import days_past_due_on
from loanlens.sources.tables import CORE_TABLES, RESOLUTIONS
from tests.example import NOON
from tests.support import normalize_rows, write_extract

NEW_YEAR = date(2025, 1, 1)


@pytest.fixture(scope="module")
def book(spark, medium_extract):
    return Portfolio.from_folder(spark, medium_extract)


def replace_tables(portfolio, **overrides):
    return Portfolio.from_frames(
        {table.name: portfolio.table(table) for table in CORE_TABLES} | overrides
    )


def area_under_roc(labels, scores):
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    positive_rank_sum = scores.rank()[labels].sum()
    return (positive_rank_sum - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def test_overdue_risk_ranks_newer_loans_without_data_leakage(book):
    def score(portfolio):
        return scoring.overdue_risk(portfolio, date(2023, 1, 1), date(2024, 12, 31))

    scores = score(book).toArrow()
    scores_pdf = scores.to_pandas()
    assert area_under_roc(scores_pdf.is_overdue, scores_pdf.risk) >= 0.70

    is_scored = F.col("status").isNotNull() & (F.year("start_date") >= 2023)
    initial_repayments_df = book.repayments.join(book.loans, "loan_id").where(
        "repayment_date <= start_date + 180"
    )
    masked_portfolio = replace_tables(
        book,
        bank_loan_accounts=book.loans.withColumn(
            "status", F.when(is_scored, "overdue").otherwise(F.col("status"))
        ),
        bank_repayments=initial_repayments_df,
    )
    assert normalize_rows(score(masked_portfolio), "loan_id", "risk") == normalize_rows(
        scores, "loan_id", "risk"
    )


def test_late_payment_risk_ranks_loans_without_status_or_future_data_leakage(book):
    scores = scoring.late_payment_risk(book, NEW_YEAR).toArrow()
    scores_pdf = scores.to_pandas()
    assert area_under_roc(scores_pdf.paid_late, scores_pdf.risk) >= 0.68

    masked_portfolio = replace_tables(
        book,
        bank_loan_accounts=book.loans.withColumn("status", F.lit(None)),
        bank_repayments=book.repayments.where(F.col("repayment_date") < NEW_YEAR),
    )
    rescored_df = scoring.late_payment_risk(masked_portfolio, NEW_YEAR)
    assert normalize_rows(rescored_df, "loan_id", "risk") == normalize_rows(
        scores, "loan_id", "risk"
    )


def test_edge_case_rows_get_valid_probabilities(spark, awkward_extract):
    portfolio = Portfolio.from_folder(spark, awkward_extract)
    scores_pdf = scoring.overdue_risk(
        portfolio, date(2024, 3, 1), date(2024, 12, 31)
    ).toPandas()
    assert len(scores_pdf) and scores_pdf.risk.between(0, 1).all()
    losses_pdf = credit_loss.expected_credit_loss(portfolio, NOON).toPandas()
    assert len(losses_pdf) and losses_pdf.loan_id.is_unique
    assert (
        losses_pdf.pd_12m.between(0, losses_pdf.pd_lifetime).all()
        and losses_pdf.pd_lifetime.max() <= 1
    )
    assert losses_pdf.expected_loss.between(0, losses_pdf.exposure).all()


def test_segments_are_compact_and_borrowers_are_assigned_to_nearest_centroid(book):
    segments_pdf = segments.borrower_segments(book).toPandas()
    principal = segments_pdf.principal.astype(float).clip(lower=0)
    features = [
        np.log(segments_pdf.n_loans),
        np.log1p(principal),
        segments_pdf.avg_rate,
        segments_pdf.late_share,
    ]
    points = pd.concat(features, axis=1)
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(segments_pdf.segment).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[segments_pdf.index, segments_pdf.segment].sum()
        <= 0.45 * (points**2).to_numpy().sum()
    )


def test_each_borrower_gets_own_segment_when_fewer_borrowers_than_segments(
    spark, example_extract
):
    rows = normalize_rows(
        segments.borrower_segments(Portfolio.from_folder(spark, example_extract))
    )
    assert [row[:5] for row in rows] == [
        (1, 2, 6000, 9, 1 / 3),
        (2, 2, 2500, 10.5, 0),
        (3, 1, 3000, 10, 0),
        (5, 1, 4000, 7, 0),
    ]
    assert len({row[5] for row in rows}) == 4


def test_default_curves_match_competing_risks_with_constant_hazards():
    transition_counts = np.zeros((1, credit_loss.N_BANDS, credit_loss.N_STATES))
    transition_counts[0, 0, [0, credit_loss.DEFAULTED, credit_loss.SETTLED_EARLY]] = (
        90,
        2,
        8,
    )
    curves = credit_loss.outcome_curves(transition_counts, horizon=24)[
        :, 0, :, credit_loss.DEFAULTED
    ]
    assert curves[:, 0] == pytest.approx(
        [0.2 * (1 - 0.9**month) for month in range(25)]
    )
    assert curves[:4, 1] == pytest.approx([0, 0, 0, 1])


def test_expected_loss_reflects_post_default_recoveries(spark, tmp_path):
    """Three interest-free loans owe 100 a month from January. One stays current, two default."""
    due_dates = [month_start(NEW_YEAR, month) for month in range(12)]
    repayments = [(1, due_date, 100) for due_date in due_dates[:9]]
    repayments += [
        (2, due_dates[0], 100),
        (3, due_dates[0], 100),
        (3, due_dates[8], 400),
    ]
    write_extract(
        tmp_path,
        bank_loan_accounts=[
            (loan_id, 1, "personal", 1200, 0, "2024-12-01", due_dates[-1], "active")
            for loan_id in (1, 2, 3)
        ],
        bank_loan_schedule=[
            (loan_id * 100 + n, loan_id, n + 1, due_date, 100)
            for loan_id in (1, 2, 3)
            for n, due_date in enumerate(due_dates)
        ],
        bank_repayments=[
            (repayment_id, *payment) for repayment_id, payment in enumerate(repayments)
        ],
    )
    portfolio = Portfolio.from_folder(spark, str(tmp_path))
    losses_df = credit_loss.expected_credit_loss(
        portfolio, NOON, history_months=9, workout_months=3
    )
    assert normalize_rows(losses_df, "loan_id", "stage", "exposure", "lgd")[1:] == [
        (2, 3, 1100, 0.75),
        (3, 3, 700, 0.75),
    ]
    performing, *defaulted = normalize_rows(losses_df, "loan_id", "expected_loss")
    assert defaulted == [(2, 825), (3, 525)]
    assert 0 < performing[1] < 0.75 * 300


def test_loan_without_schedule_defaults_91_days_after_maturity(spark, tmp_path):
    maturities = {1: "2025-07-01", 2: "2025-07-02", 3: "2025-07-01"}
    write_extract(
        tmp_path,
        bank_loan_accounts=[
            (loan_id, 1, "personal", 1000, 0, "2025-01-01", maturity_date, "active")
            for loan_id, maturity_date in maturities.items()
        ],
        bank_repayments=[(1, 1, "2025-06-01", 400), (2, 3, "2025-07-01", 1000)],
    )
    losses_df = credit_loss.expected_credit_loss(
        Portfolio.from_folder(spark, str(tmp_path)), NOON
    )
    assert normalize_rows(losses_df, "loan_id", "stage", "exposure") == [
        (1, 3, 600),
        (2, 2, 1000),
        (3, 1, 0),
    ]
    assert normalize_rows(
        losses_df.where("loan_id = 1"), "pd_lifetime", "expected_loss"
    ) == [(1, 270)]


def test_backtested_default_probabilities_predict_observed_defaults(book):
    as_of = datetime(2024, 9, 30, 12)
    settlements_df = book.table(RESOLUTIONS).where("resolution_type = 'settlement'")
    settlement_dates_df = settlements_df.groupBy("loan_id").agg(
        F.min("resolution_date").alias("settled")
    )
    # Current statuses would leak the outcome, so reconstruct last year's statuses from dates.
    originated_df = book.loans.where(F.col("start_date") <= as_of.date())
    loans_df = originated_df.join(settlement_dates_df, "loan_id", "left")
    status = F.when(F.col("settled") <= as_of.date(), "prepaid").otherwise("active")
    historical_portfolio = replace_tables(
        book, bank_loan_accounts=loans_df.withColumn("status", status)
    )
    losses_df = credit_loss.expected_credit_loss(historical_portfolio, as_of)
    predictions_df = losses_df.where("stage < 3 AND exposure > 0")
    month_ends = [month_end(as_of, month) for month in range(1, 13)]
    unsettled_days_past_due = F.zip_with(
        "days_past_due",
        F.lit(month_ends),
        lambda days_past_due, day: F.when(F.col("settled") <= day, 0).otherwise(
            days_past_due
        ),
    )
    outcomes_df = (
        predictions_df.join(days_past_due_on(book, month_ends), "loan_id")
        .join(settlement_dates_df, "loan_id", "left")
        .select(
            "pd_12m", (F.array_max(unsettled_days_past_due) > 90).alias("defaulted")
        )
    )
    outcomes_pdf = outcomes_df.toPandas()
    assert area_under_roc(outcomes_pdf.defaulted, outcomes_pdf.pd_12m) >= 0.70
    assert outcomes_pdf.pd_12m.mean() == pytest.approx(
        outcomes_pdf.defaulted.mean(), rel=0.3
    )
