"""Lending constants and expressions. Codes are free text, sensitive to case and whitespace."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loan statuses.
ACTIVE = "active"
CLOSED = "closed"
OVERDUE = "overdue"
PREPAID = "prepaid"

# Loan types.
PERSONAL = "personal"
MORTGAGE = "mortgage"
BUSINESS = "business"

# Ledger entry types.
DISBURSEMENT = "disbursement"
REPAYMENT = "repayment"
PENALTY = "penalty"
INTEREST = "interest"

# Penalty types.
LATE_FEE = "late_fee"
PREPAYMENT_FEE = "prepayment_fee"

# Resolution types.
WRITE_OFF = "write_off"
RECOVERY = "recovery"

# Borrower age bands, youngest first.
AGE_GROUPS = ("<30", "30-50", ">50")


def is_open() -> Column:
    """Check whether a loan has a status other than closed. Prepaid loans count as open."""
    return F.col("status") != CLOSED


def is_in_repayment() -> Column:
    """Check whether a loan is in repayment (active or overdue)."""
    return F.col("status").isin(ACTIVE, OVERDUE)


def has_transaction_type(transaction_type: str) -> Column:
    """Check whether a ledger entry has the given transaction type."""
    return F.col("transaction_type") == transaction_type


def principal_movement() -> Column:
    """Return an entry's principal change: positive for disbursements, negative for repayments."""
    amount = F.col("amount")
    return (
        F.when(has_transaction_type(DISBURSEMENT), amount)
        .when(has_transaction_type(REPAYMENT), -amount)
        .otherwise(0)
    )


def yearly_interest() -> Column:
    """Compute annual nominal interest on a loan's original principal, exact to six decimals."""
    return F.col("loan_amount") * F.col("interest_rate") * F.lit(Decimal("0.01"))


def age(as_of: date) -> Column:
    """Return the age a customer reaches during the calendar year of ``as_of``."""
    return F.lit(as_of.year) - F.year("dob")


def age_group(as_of: date) -> Column:
    """Return a customer's age band. Null birth dates map to the oldest band."""
    age_years = age(as_of)
    youngest, middle, oldest = AGE_GROUPS
    return (
        F.when(age_years < 30, youngest).when(age_years <= 50, middle).otherwise(oldest)
    )


def aging_band(days_past_due: Column) -> Column:
    """Map days past due to a delinquency aging band."""
    return (
        F.when(days_past_due <= 0, "current")
        .when(days_past_due <= 30, "1-30")
        .when(days_past_due <= 60, "31-60")
        .when(days_past_due <= 90, "61-90")
        .otherwise(">90")
    )
