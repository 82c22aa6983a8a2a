"""Tests that post-load data quality checks are exact without shuffling one row per ID."""

from loanlens.operators.constraints import find_duplicate_values
from loanlens.operators.profile import profile_columns
from loanlens.sources.portfolio import Portfolio
from loanlens.sources.tables import LEDGER, PENALTIES
from tests.support import (
    create_df,
    normalize_rows,
    get_operator_row_counts,
    shuffled_by_writes,
    write_extract,
)

N_ROWS = 12_000
BOUNDARY_VALUES = [-(2**63), -65, -64, -1, 0, 1, 31, 32, 63, 64, 2**32, 2**63 - 1]


def make_portfolio(spark, extract_dir, entries):
    return Portfolio.from_folder(
        spark, write_extract(extract_dir, bank_transactions=entries)
    )


def test_profile_shuffles_far_fewer_rows_than_distinct_ids(spark, tmp_path):
    portfolio = make_portfolio(
        spark, tmp_path, [(n, n // 3, "interest", n / 100) for n in range(N_ROWS)]
    )
    profile_df = profile_columns(portfolio, [LEDGER])
    assert (
        sum(get_operator_row_counts(profile_df, "Exchange", "shuffleRecordsWritten"))
        < N_ROWS / 10
    )
    assert normalize_rows(profile_df, "n_distinct") == [
        (0,),
        (1,),
        (N_ROWS // 3,),
        (N_ROWS,),
        (N_ROWS,),
    ]


def test_profile_is_exact_for_boundary_values_nulls_and_empty_tables(spark, tmp_path):
    entries = [
        (n, 7, txn_type, amount)
        for n in BOUNDARY_VALUES
        for txn_type, amount in (("", -0.01), ("a ", 0.63))
    ]
    profile_df = profile_columns(
        make_portfolio(spark, tmp_path, [*entries, (None,)]), [LEDGER, PENALTIES]
    )
    assert normalize_rows(
        profile_df.filter(profile_df.table_name == LEDGER.name).drop("table_name")
    ) == [
        ("amount", 25, 1, 2, 7.44),
        ("loan_id", 25, 1, 1, None),
        ("transaction_date", 25, 25, 0, None),
        ("transaction_id", 25, 1, 12, None),
        ("transaction_type", 25, 1, 2, 24),
    ]
    penalties_profile_df = profile_df.filter(
        profile_df.table_name == PENALTIES.name
    ).drop("table_name", "column_name")
    assert (
        normalize_rows(penalties_profile_df)
        == [(0, 0, 0, None)] * 4 + [(0, 0, 0, 0)] * 2
    )


def test_duplicate_check_shuffles_far_fewer_rows_than_distinct_ids(
    spark, tmp_path, large_plans
):
    portfolio = make_portfolio(spark, tmp_path, [(n,) for n in [*range(N_ROWS), 5000]])
    with shuffled_by_writes() as shuffle_counts:
        duplicates_df = find_duplicate_values(LEDGER.key, portfolio.ledger)
    assert (
        sum(
            shuffle_counts
            + get_operator_row_counts(
                duplicates_df, "Exchange", "shuffleRecordsWritten"
            )
        )
        < N_ROWS / 10
    )
    assert normalize_rows(duplicates_df, "key_value", "n") == [("5000", 2)]


def test_duplicate_check_is_exact_for_boundary_ids_nulls_and_pending_rows(
    spark, either_plan
):
    stored_df = create_df(
        spark, LEDGER, [(n,) for n in [*BOUNDARY_VALUES, None, -1, 2**63 - 1]]
    )
    pending_df = create_df(spark, LEDGER, [(None,), (65,), (-(2**63),), (999,), (999,)])
    assert normalize_rows(
        find_duplicate_values(LEDGER.key, stored_df), "key_value"
    ) == [("-1",), (str(2**63 - 1),)]
    assert normalize_rows(
        find_duplicate_values(LEDGER.key, stored_df, pending_df),
        "key_value",
        "n",
        "n_stored",
    ) == [
        (None, 2, 1),
        ("-1", 2, 2),
        (str(-(2**63)), 2, 1),
        (str(2**63 - 1), 2, 2),
        ("999", 2, 0),
    ]
