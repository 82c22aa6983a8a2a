"""Compute the standard portfolio reports in one run, and publish each to its own folder."""

import json
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import behaviour, exposure, income, risk
from loanlens.operators.profile import compute_digest
from loanlens.operators.rollups import income_totals
from loanlens.plans.concurrency import run_concurrently
from loanlens.plans.lineage import materialize
from loanlens.plans.unions import union_by_name
from loanlens.sources.files import FileSystemClient, Scratch
from loanlens.sources.portfolio import Portfolio
from loanlens.sources.tables import CORE_TABLES, LEDGER

MANIFEST = "manifest"
INPUTS_FILE = "inputs.json"

# These reports only sum ledger amounts, so they can read pre-aggregated totals instead of entries.
_DAILY_TOTAL_REPORTS = (
    "interest_collected",
    "trailing_penalties",
    "monthly_net_interest",
)
_LOAN_TOTAL_REPORTS = (
    "interest_margin_by_loan_type",
    "top_customers_by_profit",
    "rate_cut_impact",
)


def standard_reports(as_of: datetime) -> dict[str, Callable[[Portfolio], DataFrame]]:
    """Return the pack's report functions by name. Yearly figures cover the last complete year."""
    return {
        "active_borrowers": exposure.active_borrowers,
        "avg_age_by_loan_type": partial(exposure.avg_age_by_loan_type, as_of=as_of),
        "top_borrower_by_loan_count": exposure.top_borrower_by_loan_count,
        "total_outstanding": exposure.total_outstanding,
        "outstanding_by_loan_type": exposure.outstanding_by_loan_type,
        "top_customers_by_outstanding": exposure.top_customers_by_outstanding,
        "interest_collected": partial(income.interest_collected, year=as_of.year - 1),
        "highest_rate_loan": income.highest_rate_loan,
        "avg_monthly_interest": income.avg_monthly_interest,
        "pct_on_time_loans": behaviour.pct_on_time_loans,
        "pct_loans_with_late": behaviour.pct_loans_with_late,
        "most_late_customer": behaviour.most_late_customer,
        "avg_days_late": behaviour.avg_days_late,
        "trailing_penalties": partial(income.trailing_penalties, as_of=as_of),
        "prepaid_pct_repaid": behaviour.prepaid_pct_repaid,
        "overdue_ratio": partial(risk.overdue_ratio, as_of=as_of),
        "overdue_by_age_group": partial(risk.overdue_by_age_group, as_of=as_of),
        "overdue_by_loan_type": risk.overdue_by_loan_type,
        "monthly_net_interest": income.monthly_net_interest,
        "interest_margin_by_loan_type": income.interest_margin_by_loan_type,
        "top_customers_by_profit": income.top_customers_by_profit,
        "rate_cut_impact": income.rate_cut_impact,
    }


def analysis_report_pack(
    spark: SparkSession, input_folder: str, output_folder: str, as_of: datetime
) -> DataFrame:
    """Publish the report pack for the extract in ``input_folder``, and return its manifest."""
    return publish_reports(
        Portfolio.from_folder(spark, input_folder), output_folder, as_of
    )


def publish_reports(portfolio: Portfolio, folder: str, as_of: datetime) -> DataFrame:
    """Write each report to ``folder``/<name>, then write and return the manifest.

    Each folder is published only when complete, so a restart writes only the missing reports. The
    manifest holds each report's row count and a control total (the sum of its last column).
    """
    spark = portfolio.loans.sparkSession
    fs = FileSystemClient(spark)
    _pin_inputs(fs, f"{folder}/{INPUTS_FILE}", portfolio, as_of)

    with Scratch(spark, folder) as scratch:
        published = (
            fs.exists(f"{folder}/{n}")
            for n in _DAILY_TOTAL_REPORTS + _LOAN_TOTAL_REPORTS
        )
        preaggregated = (
            {}
            if all(published)
            else _preaggregate_portfolios(portfolio, scratch.new_path())
        )

        def publish(name: str, compute: Callable[[Portfolio], DataFrame]) -> DataFrame:
            path = f"{folder}/{name}"
            if fs.exists(path):
                return spark.read.parquet(path)
            df = compute(preaggregated.get(name, portfolio))
            staging_path = scratch.new_path()
            df.write.parquet(staging_path)
            fs.publish(staging_path, path)
            return spark.read.schema(df.schema).parquet(path)

        reports = standard_reports(as_of)
        results = run_concurrently(
            spark, *(partial(publish, *report) for report in reports.items())
        )
        _pin_inputs(fs, f"{folder}/{INPUTS_FILE}", portfolio.reopened(), as_of)
        return publish(
            MANIFEST, lambda _: _build_manifest(spark, dict(zip(reports, results)))
        )


def _preaggregate_portfolios(portfolio: Portfolio, path: str) -> dict[str, Portfolio]:
    """Map report names to portfolios with a pre-aggregated ledger, using a single ledger scan."""
    totals = materialize(income_totals(portfolio.ledger), path)
    is_daily = F.col("is_daily")
    by_day = portfolio.with_table(LEDGER, totals.filter(is_daily).drop("loan_id"))
    by_loan = portfolio.with_table(
        LEDGER, totals.filter(~is_daily).drop("transaction_date")
    )
    return dict.fromkeys(_DAILY_TOTAL_REPORTS, by_day) | dict.fromkeys(
        _LOAN_TOTAL_REPORTS, by_loan
    )


def _pin_inputs(
    fs: FileSystemClient, path: str, portfolio: Portfolio, as_of: datetime
) -> None:
    """Refuse to finish a pack that was begun with another clock or other input files."""
    tasks = (
        partial(_fingerprint_table, portfolio.table(table)) for table in CORE_TABLES
    )
    inputs = {
        "as_of": as_of.isoformat(),
        "tables": run_concurrently(portfolio.loans.sparkSession, *tasks),
    }
    if not fs.exists(path):
        fs.create_text(path, json.dumps(inputs))
    elif json.loads(fs.read_text(path)) != inputs:
        raise ValueError(
            f"{path} names another clock or other input files; use a new folder"
        )


def _fingerprint_table(table: DataFrame) -> str:
    """Hash a table's file paths, sizes and modification times, or its rows if not file-backed."""
    try:
        metadata = table.metadataColumn("_metadata")
    except AnalysisException:
        return compute_digest(table)
    file_cols = (
        metadata[name] for name in ("file_path", "file_size", "file_modification_time")
    )
    return compute_digest(table.select(*file_cols).distinct())


def _build_manifest(spark: SparkSession, results: dict[str, DataFrame]) -> DataFrame:
    report_names = spark.range(1).select(
        F.explode(F.lit(list(results))).alias("report")
    )
    control_dfs = [
        result.select(
            F.lit(name).alias("report"),
            F.lit(True).alias("is_row"),
            F.col(result.columns[-1]).cast("double").alias("control"),
        )
        for name, result in results.items()
    ]
    return (
        union_by_name([*control_dfs, report_names])
        .groupBy("report")
        .agg(F.count("is_row").alias("n_rows"), F.sum("control").alias("control_total"))
    )
