"""Recovery analysis for written-off debt."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.dates import (
    month_label,
    truncate_to_month,
    calendar_months_between,
)
from loanlens.functions.lending import RECOVERY, WRITE_OFF
from loanlens.functions.money import TOTAL, coalesce_zero, sum_where
from loanlens.plans.unions import union_by_name
from loanlens.sources.portfolio import Portfolio
from loanlens.sources.tables import RESOLUTIONS


def recovery_curves(book: Portfolio, as_of: datetime) -> DataFrame:
    """Compute cumulative monthly write-offs and recoveries by loan type and first write-off month.

    Recoveries dated before the write-off are assigned to month 0. Resolutions are pre-aggregated
    by loan and month, so the size of every window partition is bounded by the number of months.
    """
    as_of_date = F.lit(as_of.date())
    resolution_type = F.col("resolution_type")
    curve_keys = ["loan_type", "cohort"]
    is_write_off = resolution_type == WRITE_OFF
    first_write_off = F.min(F.when(F.col("has_write_off"), F.col("month")))
    monthly_totals = (
        book.table(RESOLUTIONS)
        .filter(
            resolution_type.isin(WRITE_OFF, RECOVERY)
            & (F.col("resolution_date") <= as_of_date)
        )
        .groupBy("loan_id", truncate_to_month("resolution_date").alias("month"))
        .agg(
            F.bool_or(is_write_off).alias("has_write_off"),
            sum_where(is_write_off, "amount").alias("written_off"),
            sum_where(~is_write_off, "amount").alias("recovered"),
        )
        .withColumn("cohort", first_write_off.over(Window.partitionBy("loan_id")))
        .filter(F.isnotnull("cohort"))
        .join(book.loans.select("loan_id", "loan_type"), "loan_id")
        .withColumn(
            "months_since",
            F.greatest(calendar_months_between("month", "cohort"), F.lit(0)),
        )
        .groupBy(*curve_keys, "months_since")
        .agg(
            F.count_if(F.col("month") == F.col("cohort")).alias("n_loans"),
            *(F.sum(name).alias(name) for name in ("written_off", "recovered")),
        )
    )
    month_offsets = F.explode(
        F.sequence(F.lit(0), calendar_months_between(as_of_date, "cohort"))
    )
    month_spine = monthly_totals.filter(F.col("n_loans") > 0).select(
        *curve_keys, month_offsets.alias("months_since")
    )
    window = Window.partitionBy(*curve_keys).orderBy("months_since")
    written_off = F.col("written_off").cast(TOTAL)
    recovered = F.col("recovered").cast(TOTAL)
    cumulative_cols = ("n_loans", "written_off", "recovered")
    return (
        union_by_name(
            [monthly_totals, month_spine.withColumn("is_reported", F.lit(True))]
        )
        .withColumns(
            {name: coalesce_zero(F.sum(name).over(window)) for name in cumulative_cols}
        )
        .filter("is_reported")
        .select(
            "loan_type",
            month_label("cohort").alias("cohort"),
            "months_since",
            "n_loans",
            written_off,
            recovered,
            (written_off - recovered).alias("net_loss"),
            F.try_divide(recovered.cast("double"), written_off).alias("recovery_rate"),
        )
    )
