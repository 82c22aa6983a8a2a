"""Delinquency risk scores from logistic regressions trained on the portfolio's history."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.dates import month_start
from loanlens.functions.lending import OVERDUE
from loanlens.models.features import loan_features, with_history
from loanlens.plans.joins import lookup
from loanlens.plans.lineage import checkpoint, materialize
from loanlens.sources.portfolio import Portfolio

OBSERVED_DAYS = 180
HORIZON_MONTHS = 6

_REGULARIZATION = 0.01
# Round weights for reproducibility: floating-point sums over partitions vary slightly between runs.
_WEIGHT_DECIMALS = 6
_TYPICAL_AGE = 40


def fit_probability(
    training_data: DataFrame, features: Mapping[str, Column], label_col: str
) -> Column:
    """Fit a logistic regression and return the predicted probability as a column expression.

    Falls back to the smoothed positive rate if the training data does not contain both classes.
    """
    feature_cols = [feature.cast("double") for feature in features.values()]
    examples = checkpoint(
        training_data.select(
            array_to_vector(F.array(*feature_cols)).alias("features"),
            F.col(label_col).cast("double").alias("label"),
        )
    )
    n_examples, n_positives = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_positives in (0, n_examples):
        return F.lit((n_positives + 1) / (n_examples + 2))

    model = LogisticRegression(regParam=_REGULARIZATION).fit(examples)
    log_odds = F.lit(round(model.intercept, _WEIGHT_DECIMALS))
    for weight, feature_col in zip(model.coefficients.toArray().tolist(), feature_cols):
        log_odds += round(weight, _WEIGHT_DECIMALS) * feature_col
    return 1 / (1 + F.exp(-log_odds))


def overdue_risk(
    portfolio: Portfolio, cohort_start: date, cohort_end: date
) -> DataFrame:
    """Score the overdue risk of loans originated between two dates, using their first half year.

    The model is trained on all earlier loans. is_overdue is each scored loan's actual outcome,
    which is held out from training.
    """
    loans = portfolio.loans.filter(
        F.col("status").isNotNull() & (F.col("start_date") <= cohort_end)
    )
    loans = loans.withColumn("cutoff", F.date_add("start_date", OBSERVED_DAYS))
    cutoffs = loans.select("loan_id", "cutoff")
    payments = portfolio.repayments.drop("is_partial", "schedule_id")
    history = materialize(
        with_history(
            lookup(
                loans,
                portfolio.customers.select("customer_id", "dob"),
                "customer_id",
                "left",
            ),
            lookup(payments, cutoffs, "loan_id"),
            lookup(portfolio.schedule.drop("installment_no"), cutoffs, "loan_id"),
        ).withColumn("is_overdue", F.col("status") == OVERDUE)
    )
    age = F.year("start_date") - F.year("dob")
    features = {
        **loan_features(),
        "age": F.when(age.between(15, 100), age).otherwise(_TYPICAL_AGE),
    }
    in_training_set = F.col("start_date") < cohort_start
    risk = fit_probability(history.filter(in_training_set), features, "is_overdue")
    return history.filter(~in_training_set).select(
        "loan_id", "is_overdue", risk.alias("risk")
    )


def late_payment_risk(portfolio: Portfolio, month: date) -> DataFrame:
    """Score the six-month late payment risk of loans within their term at the start of ``month``.

    To avoid leakage, the model is trained on the same target six months earlier, so it uses neither
    payments from ``month`` onward nor loan status. paid_late is the actual outcome.
    """
    training_data = _build_late_payment_examples(
        portfolio, month_start(month, -HORIZON_MONTHS)
    )
    risk = fit_probability(training_data, loan_features(), "paid_late")
    scoring_data = _build_late_payment_examples(portfolio, month_start(month))
    return scoring_data.select("loan_id", "paid_late", risk.alias("risk"))


def _build_late_payment_examples(
    portfolio: Portfolio, horizon_start: date
) -> DataFrame:
    payment_date = F.col("repayment_date")
    in_horizon = (payment_date >= horizon_start) & (
        payment_date < month_start(horizon_start, HORIZON_MONTHS)
    )
    late_counts = (
        portfolio.repayments.filter(F.col("is_late") & in_horizon)
        .groupBy("loan_id")
        .count()
    )
    loans = portfolio.loans.filter(
        (F.col("start_date") < horizon_start) & (F.col("due_date") >= horizon_start)
    )
    cutoff = F.lit(horizon_start - timedelta(days=1))
    inputs = (
        df.withColumn("cutoff", cutoff)
        for df in (loans, portfolio.repayments, portfolio.schedule)
    )
    return (
        with_history(*inputs)
        .join(late_counts, "loan_id", "left")
        .withColumn("paid_late", F.col("count").isNotNull())
    )
