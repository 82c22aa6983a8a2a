"""Data-quality reports for the stored tables and the incoming rows pending ingestion."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from loanlens.functions.lending import CLOSED, DISBURSEMENT, has_transaction_type
from loanlens.functions.money import coalesce_zero
from loanlens.functions.parsing import is_plain_number, parse_decimal
from loanlens.operators.constraints import (
    TOO_LONG,
    collect_violations,
    column_violations,
    dangling_references,
    is_too_long,
    find_duplicate_values,
)
from loanlens.operators.screening import PAYLOAD_FIELDS, parse_payloads
from loanlens.plans.joins import lookup
from loanlens.plans.unions import union_by_name
from loanlens.sources.portfolio import Portfolio
from loanlens.sources.schema import Field, Table
from loanlens.sources.tables import (
    CORE_TABLES,
    CUSTOMER_INTAKE,
    INCOMING_TABLES,
    LOAN_INTAKE,
    REPAYMENT_FEED,
)

# Maps a unique column to the incoming table that supplies its own values for that column.
_INCOMING_TABLE_BY_KEY = {"id_card": CUSTOMER_INTAKE, "repayment_id": REPAYMENT_FEED}


def _payload_rule(field: Field) -> Column:
    if not isinstance(field.type, DecimalType):
        return F.when(is_too_long(field), TOO_LONG)
    text = F.col(field.name)
    return F.when(
        is_plain_number(text) & parse_decimal(text, field.type).isNull(), "out_of_range"
    )


def check_column_rules(book: Portfolio, tables: Iterable[Table]) -> DataFrame:
    """Return all not-null, length and range violations in ``tables``, including loan payloads."""
    violations = []
    for table in tables:
        violations.append(column_violations(table, book.table(table)))
        if table is LOAN_INTAKE:
            rules = {field.name: _payload_rule(field) for field in PAYLOAD_FIELDS}
            violations.append(
                collect_violations(table, parse_payloads(book.table(table)), rules)
            )
    return union_by_name(violations).distinct()


def check_unique_keys(book: Portfolio) -> DataFrame:
    """Find duplicate primary keys and id cards across stored rows and raw incoming rows."""

    def get_incoming_rows(column: str) -> DataFrame | None:
        return (
            book.table(_INCOMING_TABLE_BY_KEY[column])
            if column in _INCOMING_TABLE_BY_KEY
            else None
        )

    return union_by_name(
        find_duplicate_values(
            field.name, book.table(table), get_incoming_rows(field.name)
        )
        for table in CORE_TABLES
        for field in table.fields
        if field.unique
    )


def check_foreign_keys(
    book: Portfolio, tables: Iterable[Table] = CORE_TABLES + INCOMING_TABLES
) -> DataFrame:
    """Find rows in ``tables`` whose foreign key has no stored parent row. Null keys are allowed."""
    return dangling_references(book, tables)


def table_rule_violations(
    book: Portfolio, tables: Sequence[Table] = CORE_TABLES
) -> DataFrame:
    """Return (table_name, row_id, column_name, rule, value) per violation in stored ``tables``.

    A duplicate value is reported once, without a row_id.
    """
    violations = [column_violations(table, book.table(table)) for table in tables]
    duplicates = [
        find_duplicate_values(field.name, book.table(table)).select(
            F.lit(table.name).alias("table_name"),
            F.col("key_name").alias("column_name"),
            F.lit("unique").alias("rule"),
            F.col("key_value").alias("value"),
        )
        for table in tables
        for field in table.fields
        if field.unique
    ]
    orphans = dangling_references(book, tables).withColumns(
        {"rule": F.lit("foreign_key"), "value": F.col("missing_value").cast("string")}
    )
    return union_by_name([*violations, *duplicates, orphans.drop("missing_value")])


def loan_consistency_audit(book: Portfolio) -> DataFrame:
    """Return (loan_id, issue) for loans inconsistent with their schedule, payments or ledger."""
    installment_no = F.col("installment_no")
    installments = (
        book.schedule.groupBy("loan_id", "installment_no")
        .agg(F.count("*").alias("copies"), F.sum("expected_amount").alias("due"))
        .groupBy("loan_id")
        .agg(
            F.sum("due").alias("due"),
            (F.max("copies") > 1).alias("has_repeats"),
            (F.count_if(installment_no >= 1) < F.max(installment_no)).alias("has_gaps"),
        )
    )
    schedule_loan_ids = book.schedule.select(
        "schedule_id", F.col("loan_id").alias("owner")
    )
    payments = book.repayments.select(
        "repayment_id", "loan_id", "repayment_amount", "schedule_id"
    )
    payment_totals = (
        lookup(payments, schedule_loan_ids, "schedule_id", "left")
        .groupBy("loan_id")
        .agg(
            F.sum("repayment_amount").alias("paid"),
            F.bool_or(F.col("owner") != F.col("loan_id")).alias("pays_another"),
        )
    )
    disbursements = (
        book.ledger.filter(has_transaction_type(DISBURSEMENT))
        .groupBy("loan_id")
        .agg(F.sum("amount").alias("paid_out"))
    )
    checks = {
        "no_schedule": F.col("has_repeats").isNull(),
        "repeated_installment": F.col("has_repeats"),
        "missing_installment": F.col("has_gaps"),
        "foreign_installment": F.col("pays_another"),
        "closed_underpaid": (F.col("status") == CLOSED)
        & (coalesce_zero("paid") < coalesce_zero("due")),
        "disbursement_mismatch": coalesce_zero("paid_out") != F.col("loan_amount"),
    }
    issues = F.array(*(F.when(condition, issue) for issue, condition in checks.items()))
    return (
        book.loans.join(installments, "loan_id", "left")
        .join(payment_totals, "loan_id", "left")
        .join(disbursements, "loan_id", "left")
        .select("loan_id", F.explode(issues).alias("issue"))
        .filter(F.col("issue").isNotNull())
    )
