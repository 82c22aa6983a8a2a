"""Split installments into interest and principal on the declining balance.

Interest is rounded at every installment, so each balance depends on the previous one. A loan's
installments are therefore collected into an array and folded in order, in integer cents. Each
array holds at most one chunk of a schedule. A typical schedule fits in a single chunk; longer
ones carry the closing balance of each chunk into the next.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.money import from_cents, to_hundredths
from loanlens.plans.joins import lookup
from loanlens.plans.lineage import checkpoint, materialize
from loanlens.plans.ordered import running_totals
from loanlens.plans.unions import union_by_name
from loanlens.sources.portfolio import Portfolio

INSTALLMENTS_PER_CHUNK = 50_000

# Appending to an array copies it, so balance arrays are built one small page of a chunk at a time.
_INSTALLMENTS_PER_PAGE = 32
# Converts an annual rate in basis points to a monthly fraction.
_RATE_DIVISOR = 12 * 100 * 100


def amortize_schedule(
    book: Portfolio, chunk_size: int = INSTALLMENTS_PER_CHUNK
) -> DataFrame:
    """Compute the opening balance, interest, principal and closing balance of each installment.

    Installments are ordered by due date and then schedule_id, and each counts as one month.
    Interest that an installment does not cover is not capitalized.
    """
    installments = book.schedule.select(
        "loan_id",
        "due_date",
        "schedule_id",
        to_hundredths(F.col("expected_amount")).alias("cents"),
    )
    terms = book.loans.select(
        "loan_id",
        to_hundredths(F.col("loan_amount")).alias("opening"),
        to_hundredths(F.col("interest_rate")).alias("rate"),
    )
    installment_counts = installments.groupBy("loan_id").count()
    long_loans = installment_counts.filter(F.col("count") > chunk_size).select(
        "loan_id"
    )
    if long_loans.isEmpty():
        return _explode_chunks(
            _collect_installments(installments, "loan_id").join(terms, "loan_id")
        )

    long_loans = materialize(long_loans)
    short_schedules = lookup(installments, long_loans, "loan_id", "left_anti")
    long_schedules = lookup(installments, long_loans, "loan_id", "left_semi")
    chunks = [
        _collect_installments(short_schedules, "loan_id").join(terms, "loan_id"),
        _chunk_long_schedules(long_schedules, terms, chunk_size),
    ]
    return _explode_chunks(union_by_name(chunks))


def _collect_installments(installments: DataFrame, *keys: str) -> DataFrame:
    sorted_installments = F.sort_array(
        F.collect_list(F.struct("due_date", "schedule_id", "cents"))
    )
    return installments.groupBy(*keys).agg(sorted_installments.alias("installments"))


def _chunk_long_schedules(
    installments: DataFrame, terms: DataFrame, chunk_size: int
) -> DataFrame:
    """Split long schedules into chunks, indexed by ``leg``, and compute their opening balances.

    Each iteration speculatively evaluates all remaining chunks of a loan in parallel, using its
    current balance. That balance is correct up to the first chunk that changes it, so chunks in
    which the loan is paid off or interest-only need no extra iteration.
    """
    numbered = running_totals(
        installments, ["loan_id"], ["due_date", "schedule_id"], turn=F.lit(1)
    )
    with_chunk_index = numbered.withColumn(
        "leg", F.floor((F.col("turn") - 1) / chunk_size)
    )
    chunks = materialize(_collect_installments(with_chunk_index, "loan_id", "leg"))
    pending_loans = materialize(
        terms.join(chunks.select("loan_id").distinct(), "loan_id").withColumn(
            "first", F.lit(0)
        )
    )

    closing_balance = F.aggregate("installments.cents", "opening", _next_balance)
    chunk_ranges = pending_loans.withColumn("last", F.lit(None).cast("long")).limit(0)
    while not pending_loans.isEmpty():
        first_change = (
            lookup(chunks, pending_loans, "loan_id")
            .filter(F.col("leg") >= F.col("first"))
            .select("loan_id", "leg", "opening", closing_balance.alias("closing"))
            .filter(F.col("closing") != F.col("opening"))
            .groupBy("loan_id")
            .agg(
                F.min("leg").alias("last"), F.min_by("closing", "leg").alias("closing")
            )
        )
        resolved_ranges = materialize(
            pending_loans.join(first_change, "loan_id", "left")
        )
        chunk_ranges = checkpoint(
            chunk_ranges.unionByName(resolved_ranges.drop("closing"))
        )
        pending_loans = resolved_ranges.filter(F.col("last").isNotNull()).select(
            "loan_id",
            F.col("closing").alias("opening"),
            "rate",
            (F.col("last") + 1).alias("first"),
        )

    last_chunks = chunks.groupBy("loan_id").agg(F.max("leg").alias("final"))
    range_end = F.coalesce("last", "final")
    opening_balances = (
        chunk_ranges.join(last_chunks, "loan_id")
        .filter(F.col("first") <= range_end)
        .select(
            "loan_id",
            F.explode(F.sequence("first", range_end)).alias("leg"),
            "opening",
            "rate",
        )
    )
    return chunks.join(opening_balances, ["loan_id", "leg"])


def _explode_chunks(chunks: DataFrame) -> DataFrame:
    """Explode chunks, each with a rate and opening balance, into one row per installment."""
    page_starts = F.sequence(
        F.lit(1), F.size("installments"), F.lit(_INSTALLMENTS_PER_PAGE)
    )
    pages = F.transform(
        page_starts,
        lambda start: F.slice("installments", start, _INSTALLMENTS_PER_PAGE),
    )

    def apply_page(balance: Column, page: Column) -> Column:
        return F.aggregate(page["cents"], balance, _next_balance)

    def apply_installment(balance: Column, installment: Column) -> Column:
        return _next_balance(balance, installment["cents"])

    page_rows = _explode_with_opening_balance(
        chunks.withColumn("items", pages), apply_page
    )
    installment_rows = _explode_with_opening_balance(page_rows, apply_installment)
    opening_balance = F.col("opening")
    closing_balance = apply_installment(opening_balance, F.col("items"))
    return installment_rows.select(
        "items.schedule_id",
        "loan_id",
        from_cents(opening_balance).alias("opening_balance"),
        from_cents(_interest(opening_balance)).alias("interest"),
        from_cents(opening_balance - closing_balance).alias("principal"),
        from_cents(closing_balance).alias("closing_balance"),
    )


def _explode_with_opening_balance(
    df: DataFrame, step_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Explode the ``items`` array and add each item's opening balance."""
    opening_balances = F.aggregate(
        F.slice("items", 1, F.size("items") - 1),
        F.array("opening").cast("array<bigint>"),
        lambda acc, item: F.concat(acc, F.array(step_fn(F.element_at(acc, -1), item))),
    )
    return df.withColumn("opening", opening_balances).select(
        "loan_id", "rate", F.inline(F.arrays_zip("items", "opening"))
    )


def _interest(balance: Column) -> Column:
    """Compute one month's interest, rounded half away from zero.

    The balance is split into a quotient and a remainder to avoid overflow.
    """
    rate = F.col("rate")
    divisor = F.lit(_RATE_DIVISOR)
    scaled_remainder = balance % divisor * rate
    rounding_bias = F.when(scaled_remainder < 0, -_RATE_DIVISOR // 2).otherwise(
        _RATE_DIVISOR // 2
    )
    scaled_quotient = F.call_function("div", balance, divisor) * rate
    return scaled_quotient + F.call_function(
        "div", scaled_remainder + rounding_bias, divisor
    )


def _next_balance(balance: Column, installment: Column) -> Column:
    return balance - F.greatest(
        F.least(installment - _interest(balance), balance), F.lit(0)
    )
