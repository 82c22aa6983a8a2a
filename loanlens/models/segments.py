"""Segment borrowers by loan volume, interest rate and late payment share with k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.money import TOTAL, coalesce_zero, to_hundredths
from loanlens.plans.concurrency import run_concurrently
from loanlens.plans.lineage import materialize
from loanlens.sources.portfolio import Portfolio


def borrower_profiles(portfolio: Portfolio) -> DataFrame:
    """Return each borrower's loan count, total principal, mean rate and share of late payments."""
    payment_counts = portfolio.repayments.groupBy("loan_id").agg(
        F.count("*").alias("n_payments"), F.count_if("is_late").alias("n_late")
    )
    return (
        portfolio.loans.join(payment_counts, "loan_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("n_loans"),
            F.sum("loan_amount").cast(TOTAL).alias("principal"),
            (F.avg(to_hundredths(F.col("interest_rate"))) / 100).alias("avg_rate"),
            coalesce_zero(F.sum("n_late") / F.sum("n_payments")).alias("late_share"),
        )
    )


def borrower_segments(
    portfolio: Portfolio, n_segments: int = 5, n_init: int = 4
) -> DataFrame:
    """Return the borrower profiles, each with its segment ID.

    Counts and amounts are log-transformed, and all four features are standardised. k-means can
    converge to a poor local optimum, so it runs with ``n_init`` seeds and the lowest-cost model
    is kept.
    """
    profiles = materialize(borrower_profiles(portfolio))
    features = [
        F.log("n_loans"),
        F.log1p(F.greatest(F.col("principal").cast("double"), F.lit(0.0))),
        F.col("avg_rate"),
        F.col("late_share"),
    ]
    stats = profiles.agg(
        *(F.array(F.avg(col), F.stddev_pop(col)) for col in features)
    ).first()
    scaled = [
        (col - mean) / stddev for col, (mean, stddev) in zip(features, stats) if stddev
    ]
    if not scaled:
        return profiles.withColumn("segment", F.lit(0))

    dataset = profiles.withColumn("features", array_to_vector(F.array(*scaled)))
    estimators = [
        KMeans(k=n_segments, seed=seed, predictionCol="segment")
        for seed in range(n_init)
    ]
    models = run_concurrently(
        dataset.sparkSession,
        *(partial(estimator.fit, dataset) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(dataset).drop("features")
