"""Validate incoming rows before they are stored. Each row gets the first matching ``outcome``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.money import TOTAL
from loanlens.functions.parsing import parse_date, parse_decimal, parse_json_object
from loanlens.operators.changes import INSERT
from loanlens.operators.constraints import any_missing, any_too_long
from loanlens.operators.rules import partial_flag
from loanlens.plans.joins import lookup, prune
from loanlens.sources.portfolio import Portfolio
from loanlens.sources.tables import CUSTOMER_INTAKE, LOANS, REPAYMENTS

INSERTED = "inserted"
BOOKED = "booked"
POSTED = "posted"

# Loan columns read from a request's JSON payload.
PAYLOAD_FIELDS = LOANS.fields[2:]


def _select_with_marker(
    df: DataFrame, key: str, marker_col: str, *columns: str
) -> DataFrame:
    return df.select(key, F.lit(True).alias(marker_col), *columns)


def _is_orphaned(foreign_key: str, marker_col: str) -> Column:
    return F.col(foreign_key).isNotNull() & F.col(marker_col).isNull()


def validate_customers(intake: DataFrame, customers: DataFrame) -> DataFrame:
    """Deduplicate ``intake`` and add each row's validation outcome.

    ID cards must be unique: an existing customer takes precedence, then the valid row with the
    lowest intake_id. Nulls compare equal, so only one customer can have a null id_card.
    """
    dob = F.col("dob")
    validated = intake.dropDuplicates(["intake_id"]).withColumn(
        "fault",
        F.when(any_missing(CUSTOMER_INTAKE.fields), "missing_name")
        .when(any_too_long(CUSTOMER_INTAKE.fields), "too_long")
        .when(dob.isNotNull() & parse_date(dob).isNull(), "bad_dob"),
    )
    candidates = validated.filter(F.col("fault").isNull()).select(
        "id_card", "intake_id"
    )
    accepted = (
        candidates.unionByName(
            _select_with_marker(customers, "id_card", "stored"),
            allowMissingColumns=True,
        )
        .groupBy("id_card")
        .agg(F.min("intake_id").alias("intake_id"), F.count("stored").alias("n_stored"))
        .filter(F.col("n_stored") == 0)
    )
    id_card_outcome = F.when(F.col("wins"), INSERTED).otherwise("duplicate_id_card")
    return validated.join(
        _select_with_marker(accepted, "intake_id", "wins"), "intake_id", "left"
    ).select(*intake.columns, F.coalesce("fault", id_card_outcome).alias("outcome"))


def parse_payloads(intake: DataFrame) -> DataFrame:
    """Parse each JSON payload into string loan columns, applying defaults, and add is_object."""
    terms = F.col("terms")
    payload_cols = {
        field.name: F.when(
            F.map_contains_key(terms, field.name), terms[field.name]
        ).otherwise(F.lit(field.default))
        for field in PAYLOAD_FIELDS
    }
    # Wrap in a generator so the payload is parsed once rather than on every downstream reference.
    parsed = intake.withColumn(
        "terms", F.explode(F.array(parse_json_object(F.col("payload"))))
    )
    return parsed.withColumns({"is_object": terms.isNotNull(), **payload_cols}).drop(
        "terms"
    )


def validate_loan_requests(intake: DataFrame, customers: DataFrame) -> DataFrame:
    """Deduplicate ``intake`` and add the typed loan columns and validation outcome."""
    requests = parse_payloads(
        lookup(
            intake.dropDuplicates(["intake_id"]),
            _select_with_marker(customers, "customer_id", "known_customer"),
            "customer_id",
            "left",
            keys_from=intake,
        )
    )
    typed = requests.withColumn(
        "incomplete", any_missing(LOANS.fields[1:])
    ).withColumns(
        {
            **{name: parse_date(F.col(name)) for name in ("start_date", "due_date")},
            **{
                name: parse_decimal(F.col(name), LOANS.field(name).type)
                for name in ("loan_amount", "interest_rate")
            },
        }
    )
    outcome = (
        F.when(~F.col("is_object"), "malformed")
        .when(F.col("incomplete"), "missing_value")
        .when(
            any_missing(PAYLOAD_FIELDS) | any_too_long(PAYLOAD_FIELDS), "invalid_value"
        )
        .when(F.col("known_customer").isNull(), "unknown_customer")
        .otherwise(BOOKED)
    )
    return typed.select(*intake.columns, *LOANS.columns[2:], outcome.alias("outcome"))


def validate_payments(feed: DataFrame, portfolio: Portfolio) -> DataFrame:
    """Deduplicate ``feed`` and add outcome, loan_status and flagged_partial to its raw columns."""
    existing = _select_with_marker(
        prune(portfolio.repayments, feed, "repayment_id"), "repayment_id", "stored"
    )
    loans = _select_with_marker(portfolio.loans, "loan_id", "known_loan", "status")
    schedule = _select_with_marker(
        portfolio.schedule, "schedule_id", "known_installment", "expected_amount"
    )

    payments = feed.dropDuplicates(["repayment_id"]).join(
        existing, "repayment_id", "left"
    )
    payments = lookup(payments, loans, "loan_id", "left", keys_from=feed)
    payments = lookup(payments, schedule, "schedule_id", "left", keys_from=feed)
    outcome = (
        F.when(F.col("stored"), "already_stored")
        .when(any_missing(REPAYMENTS.fields), "missing_value")
        .when(_is_orphaned("loan_id", "known_loan"), "unknown_loan")
        .when(_is_orphaned("schedule_id", "known_installment"), "unknown_schedule")
        .otherwise(POSTED)
    )
    return payments.select(
        *feed.columns,
        outcome.alias("outcome"),
        F.col("status").alias("loan_status"),
        partial_flag().alias("flagged_partial"),
    )


def reject_invalid_batches(validated: DataFrame) -> DataFrame:
    """Mark valid payments as batch_rejected if their batch contains an invalid row."""
    outcome = F.col("outcome")
    invalid_batches = _select_with_marker(
        validated.filter(outcome != POSTED), "batch_id", "faulty"
    ).distinct()
    return (
        lookup(validated, invalid_batches, "batch_id", "left")
        .withColumn(
            "outcome",
            F.when(F.col("faulty") & (outcome == POSTED), "batch_rejected").otherwise(
                outcome
            ),
        )
        .select(validated.columns)
    )


def batch_outcomes(validated: DataFrame) -> DataFrame:
    """Summarize validated payments per batch: totals and whether every row can be posted."""
    n_invalid = F.count_if(F.col("outcome") != POSTED)
    is_accepted = n_invalid == 0
    return validated.groupBy("batch_id").agg(
        F.count("*").alias("n_rows"),
        n_invalid.alias("n_faulty"),
        is_accepted.alias("accepted"),
        F.when(is_accepted, F.sum("repayment_amount"))
        .otherwise(0)
        .cast(TOTAL)
        .alias("posted_amount"),
        F.when(is_accepted, F.count_if("flagged_partial"))
        .otherwise(0)
        .alias("n_partial"),
    )


def validate_penalties(change_log: DataFrame, portfolio: Portfolio) -> DataFrame:
    """Return the earliest insert of each penalty in ``change_log`` with its validation outcome."""
    inserts = change_log.filter(F.col("op") == INSERT)
    existing = _select_with_marker(
        prune(portfolio.penalties, inserts, "penalty_id"), "penalty_id", "stored"
    )
    loans = _select_with_marker(portfolio.loans, "loan_id", "known_loan")
    payments = _select_with_marker(
        portfolio.repayments, "repayment_id", "known_payment"
    )

    penalties = (
        inserts.groupBy("penalty_id")
        .agg(F.min_by(F.struct(*change_log.columns), "change_id").alias("first"))
        .select("first.*")
        .join(existing, "penalty_id", "left")
    )
    penalties = lookup(penalties, loans, "loan_id", "left", keys_from=inserts)
    penalties = lookup(penalties, payments, "repayment_id", "left", keys_from=inserts)
    outcome = (
        F.when(F.col("stored"), "already_stored")
        .when(F.col("known_loan").isNull(), "unknown_loan")
        .when(_is_orphaned("repayment_id", "known_payment"), "unknown_repayment")
        .otherwise(POSTED)
    )
    return penalties.select(*change_log.columns, outcome.alias("outcome"))
