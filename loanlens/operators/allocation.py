"""Match payments to installments with an ordered merge, avoiding a many-to-many join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.money import MONEY
from loanlens.operators.rollups import due_per_loan
from loanlens.operators.rules import partial_flag
from loanlens.plans.joins import lookup
from loanlens.plans.lineage import materialize_if_large
from loanlens.plans.ordered import forward_fill, running_totals
from loanlens.plans.unions import union_by_name
from loanlens.sources.portfolio import Portfolio


def allocate_payments(portfolio: Portfolio) -> DataFrame:
    """Allocate each positive payment to its loan's installments, oldest first (FIFO).

    Running totals map each payment and installment to an interval of cumulative amounts. An
    allocation is the overlap of a payment interval and an installment interval, and starts where
    one of the two starts. It is therefore enough to sort the start points and forward-fill the
    current payment and installment. Overpayments beyond the last installment have a null
    schedule_id.
    """
    schedule = portfolio.schedule.filter(F.col("expected_amount") > 0)
    payments = _with_cumulative_range(
        portfolio.repayments.filter(F.col("repayment_amount") > 0).select(
            "loan_id", "repayment_id", "repayment_date", "repayment_amount"
        )
    )
    installments = _with_cumulative_range(
        schedule.select("loan_id", "schedule_id", "due_date", "expected_amount")
    )
    overpayment_starts = due_per_loan(schedule).withColumnRenamed("total_due", "start")
    interval_starts = union_by_name(
        [
            payments.withColumn("is_payment", F.lit(True)),
            union_by_name([installments, overpayment_starts]).withColumn(
                "is_payment", F.lit(False)
            ),
        ]
    )

    interval = F.struct("id", "day", (F.col("start") + F.col("amount")).alias("end"))
    filled = forward_fill(
        materialize_if_large(interval_starts),
        ["loan_id"],
        ["start", "is_payment"],
        payment=F.when(F.col("is_payment"), interval),
        installment=F.when(~F.col("is_payment"), interval),
    )
    overlap = F.least("payment.end", "installment.end") - F.col("start")
    return filled.filter(F.col("payment.end") > F.col("start")).select(
        F.col("payment.id").alias("repayment_id"),
        F.col("installment.id").alias("schedule_id"),
        "loan_id",
        overlap.cast(MONEY).alias("allocated"),
        F.datediff("payment.day", "installment.day").alias("days_after_due"),
    )


def _with_cumulative_range(df: DataFrame) -> DataFrame:
    amount = F.col("amount")
    cumulative = running_totals(
        df.toDF("loan_id", "id", "day", "amount"),
        ["loan_id"],
        ["day", "id"],
        end=amount,
    )
    return cumulative.withColumn("start", F.col("end") - amount).drop("end")


def link_unassigned_payments(payments: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the unassigned payments, each linked to its loan's nearest installment by due date.

    Ties go to the earlier due date and then the lower schedule_id. The result has the payment's
    columns, with is_partial recomputed, plus days_after_due. The search runs over one row per loan
    and calendar day, however many payments share that day.
    """
    unassigned = payments.filter(F.col("schedule_id").isNull()).drop("schedule_id")
    daily_events = (
        union_by_name(
            [
                unassigned.select("loan_id", F.col("repayment_date").alias("day")),
                schedule.withColumnRenamed("due_date", "day"),
            ]
        )
        .groupBy("loan_id", "day")
        .agg(
            F.bool_or(F.col("schedule_id").isNull()).alias("has_payment"),
            F.min("schedule_id").alias("schedule_id"),
            F.min_by("expected_amount", "schedule_id").alias("expected_amount"),
        )
    )
    installment = F.struct("schedule_id", "expected_amount", "day")
    due_installment = F.when(F.col("schedule_id").isNotNull(), installment)
    window = Window.partitionBy("loan_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    next_is_nearer = F.datediff("next.day", "day") < F.datediff("day", "last.day")
    nearest_installments = (
        daily_events.withColumn(
            "last",
            F.last(due_installment, ignorenulls=True).over(window.orderBy("day")),
        )
        .withColumn(
            "next",
            F.last(due_installment, ignorenulls=True).over(
                window.orderBy(F.desc("day"))
            ),
        )
        .filter("has_payment")
        .withColumn(
            "nearest",
            F.when(next_is_nearer, F.col("next")).otherwise(F.coalesce("last", "next")),
        )
        .select(
            "loan_id",
            F.col("day").alias("repayment_date"),
            "nearest.schedule_id",
            "nearest.expected_amount",
            F.datediff("day", "nearest.day").alias("days_after_due"),
        )
    )
    return (
        lookup(unassigned, nearest_installments, ["loan_id", "repayment_date"], "left")
        .withColumn("is_partial", partial_flag())
        .select(*payments.columns, "days_after_due")
    )
