"""Tests for table readers and transactional warehouse writes."""

from datetime import date
from pathlib import Path

import pytest

from loanlens import Portfolio, Warehouse
from loanlens.jobs.loading import (
    compact_tables,
    store_table,
    find_unreferenced_files,
    write_clustered_tables,
)
from loanlens.jobs.writes import append_with_defaults
from loanlens.sources.delimited import read_csv, write_csv
from loanlens.sources.files import path_of
from loanlens.sources.tables import (
    CUSTOMERS,
    LEDGER,
    LOANS,
    PENALTIES,
    REPAYMENTS,
    SCHEDULE,
)
from loanlens.sources.warehouse import ConcurrentRunError
from tests.example import NOON
from tests.support import assert_same_rows, create_df, normalize_rows, stopping_after


def test_csv_round_trip_preserves_strings_and_microseconds(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        "a\\",
        '\\"',
        "\\N",
        "null",
        ",",
        "#",
        "\t",
        "\x00",
    ]
    texts += ["a\r\nb", "\r", "\n", "﻿a", "é😀 ", "x" * 100_000]
    timestamp = "2025-09-28 02:30:00.000001"
    customers_df = create_df(
        spark,
        CUSTOMERS,
        [(i, t, None, t, None, t, timestamp) for i, t in enumerate(texts)],
    )
    write_csv(customers_df, str(tmp_path / "csv"))
    assert_same_rows(read_csv(spark, str(tmp_path / "csv"), CUSTOMERS), customers_df)


@pytest.mark.parametrize(
    "content",
    [
        "schedule_id,loan_id,installment_no,due_date,expected_amount\n1,1,1,soon,5.00\n",
        "loan_id,schedule_id,installment_no,due_date,expected_amount\n1,2,1,2025-01-01,5.00\n",
    ],
    ids=["mistyped value", "swapped columns"],
)
def test_read_csv_raises_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "schedule.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), SCHEDULE).collect()


def test_dataframes_and_catalog_tables_are_cast_to_declared_schema(
    spark, example_extract
):
    loans_df = Portfolio.from_folder(spark, example_extract).loans
    strings_df = loans_df.select(
        *(loans_df[name].cast("string") for name in reversed(loans_df.columns))
    )
    strings_df.createOrReplaceGlobalTempView(LOANS.name)
    assert_same_rows(Portfolio.from_frames({LOANS.name: strings_df}).loans, loans_df)
    assert_same_rows(Portfolio.from_catalog(spark, "global_temp").loans, loans_df)


def double_two_tables(draft):
    draft.append(PENALTIES, draft.read(PENALTIES))
    draft.append(SCHEDULE, draft.read(SCHEDULE))
    draft.record(draft.read(PENALTIES).groupBy().count())


def get_row_counts(source):
    return source.read(PENALTIES).count(), source.read(SCHEDULE).count()


def test_runs_are_atomic_and_idempotent(example_warehouse):
    initial_snapshot = example_warehouse.snapshot()
    with stopping_after(0):
        example_warehouse.run("double", double_two_tables)
    assert get_row_counts(example_warehouse) == (2, 5)
    for _ in range(2):
        assert normalize_rows(example_warehouse.run("double", double_two_tables)) == [
            (4,)
        ]
        assert get_row_counts(example_warehouse) == (4, 10)
    assert get_row_counts(initial_snapshot) == (2, 5)


def test_conflicting_run_commits_nothing_and_can_be_retried(example_warehouse):
    def conflict_on_first_attempt(draft):
        double_two_tables(draft)
        example_warehouse.run("faster", double_two_tables)

    with pytest.raises(ConcurrentRunError):
        example_warehouse.run("slower", conflict_on_first_attempt)
    assert get_row_counts(example_warehouse) == (4, 10)
    assert normalize_rows(
        example_warehouse.run("slower", conflict_on_first_attempt)
    ) == [(8,)]
    assert get_row_counts(example_warehouse) == (8, 20)


def test_compaction_merges_appended_parts_and_preserves_rows(example_warehouse):
    for run_id in "ab":
        example_warehouse.run(run_id, double_two_tables)
    before = example_warehouse.snapshot()
    example_warehouse.run("compact", compact_tables, most_appends=2)
    after = example_warehouse.snapshot()
    assert after.parts[LOANS.name] == before.parts[LOANS.name]
    for table in (PENALTIES, SCHEDULE):
        assert len(after.parts[table.name]) == 1
        assert_same_rows(after.read(table), before.read(table))


def test_replayed_batch_is_skipped_and_missing_checkpoint_raises(example_warehouse):
    for batch_id in (0, 1, 1):
        example_warehouse.run_batch("doubling", batch_id, double_two_tables)
    assert get_row_counts(example_warehouse) == (8, 20)
    with pytest.raises(FileNotFoundError, match="no checkpoint"):
        example_warehouse.checkpoint_location("doubling")


def test_finds_latest_of_many_commits(spark, tmp_path):
    executed_runs = []
    for run_number in [*range(20), *range(20)]:
        Warehouse(spark, str(tmp_path)).run(
            str(run_number), lambda _draft, n: executed_runs.append(n), run_number
        )
    assert executed_runs == list(range(20))


def test_reopening_over_extract_preserves_committed_changes(
    spark, example_warehouse, example_extract
):
    example_warehouse.run("double", double_two_tables)
    assert get_row_counts(
        Warehouse.over_extract(spark, example_warehouse.root, example_extract)
    ) == (4, 10)


def test_replaced_files_are_reported_as_unreferenced_but_not_deleted(example_warehouse):
    schedule_df = example_warehouse.read(SCHEDULE)
    assert normalize_rows(find_unreferenced_files(example_warehouse)) == []
    example_warehouse.run("first", store_table, SCHEDULE, schedule_df)
    assert normalize_rows(find_unreferenced_files(example_warehouse)) == []
    (original_file,) = map(path_of, example_warehouse.read(SCHEDULE).inputFiles())
    example_warehouse.run("second", store_table, SCHEDULE, schedule_df)
    assert normalize_rows(find_unreferenced_files(example_warehouse), "path") == [
        (original_file,)
    ]
    assert Path(original_file.removeprefix("file:")).is_file()


def test_rewrite_rejects_files_not_in_table(example_warehouse):
    ledger_files = example_warehouse.read(LEDGER).inputFiles()
    with pytest.raises(ValueError, match="not a current file"):
        example_warehouse.run(
            "stray",
            lambda draft: draft.rewrite_files(LOANS, ledger_files, lambda df: df),
        )


def test_clustering_preserves_rows_and_enables_partition_pruning(awkward_warehouse):
    before = awkward_warehouse.snapshot()
    for run_id in ("cluster", "cluster again"):
        awkward_warehouse.run(run_id, write_clustered_tables)
    after = awkward_warehouse.snapshot()
    for table in (LOANS, REPAYMENTS, LEDGER):
        assert_same_rows(after.read(table), before.read(table))

    date_range = date(2024, 3, 2), date(2024, 3, 31)
    march_df = after.read_between(LEDGER, *date_range)
    assert {path.split("/")[-2] for path in march_df.inputFiles()} == {"period=202403"}
    assert_same_rows(march_df, before.read_between(LEDGER, *date_range))


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark, example_warehouse):
    loan = (None, 1, None, 20, 1, "2025-01-01", "2026-01-01", None)
    null_status_df = create_df(spark, LOANS, [loan]).drop("loan_id")
    omitted_status_df = null_status_df.drop("status")
    example_warehouse.run(
        "append", append_with_defaults, LOANS, [omitted_status_df, null_status_df], NOON
    )
    appended_df = example_warehouse.read(LOANS).filter("loan_id > 6")
    assert normalize_rows(appended_df, "loan_id", "status") == [
        (7, None),
        (8, "active"),
    ]
    with pytest.raises(ValueError, match="all batches or none"):
        example_warehouse.run(
            "mixed", append_with_defaults, LOANS, [appended_df, null_status_df], NOON
        )
