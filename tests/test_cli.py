"""End-to-end tests for the command-line interface."""

from pathlib import Path

import pytest

from loanlens import Portfolio, Warehouse
from loanlens.cli import main
from loanlens.plans.lineage import get_shared_folder
from loanlens.sources import tables
from tests.support import assert_same_rows, normalize_rows, stopping_after


def test_lists_queries_and_writes_query_output(
    spark, example_extract, tmp_path, capsys
):
    main(["list-queries"])
    assert "total_outstanding" in capsys.readouterr().out
    output = str(tmp_path / "output")
    main(
        ["--output", output, "query", "total_outstanding", "--extract", example_extract]
    )
    assert normalize_rows(spark.read.parquet(output)) == [(11000,)]


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--extract", "anywhere"])


def test_daily_warehouse_workflow(spark, example_extract, tmp_path, capsys):
    root = str(tmp_path)
    incoming_arg = f"--incoming {example_extract}"
    as_of_arg = "--as-of 2025-09-30T12:00"
    for command in (
        f"create --extract {example_extract}",
        "build-aggregates",
        f"book-loans {incoming_arg}",
        f"post-repayments {incoming_arg} {as_of_arg} --whole-batches --run-id feed",
        f"stream penalty-alerts {incoming_arg}",
        f"apply-changes penalty {incoming_arg}",
        f"close-loans {as_of_arg} --loan-ids 5",
        f"charge-prepayments {as_of_arg}",
        f"write-statements {as_of_arg} --month 2024-03-09",
        "write-customer-statements",
    ):
        main([*command.split(), "--warehouse", root])
    main(["--output", f"{tmp_path}/findings", "verify", "--warehouse", root])
    # The penalty log references a missing repayment, and change log merges never reject rows.
    assert normalize_rows(spark.read.parquet(f"{tmp_path}/findings")) == [
        ("bank_penalties", 5, "repayment_id", "foreign_key", "99")
    ]
    assert Warehouse(spark, root).read(tables.MONTHLY_SUMMARY).count() == 7

    capsys.readouterr()
    main(
        [
            "sql",
            "SELECT fn_total_penalty_by_type(2, 'prepayment_fee', 2025)",
            "--book",
            root,
        ]
    )
    assert "23.81" in capsys.readouterr().out
    main(["customer-statement", "--warehouse", root, "--customer-id", "2"])
    assert "23.81" in capsys.readouterr().out
    main(
        [
            "falling-due",
            "--book",
            root,
            "--first-day",
            "2026-09-01",
            "--last-day",
            "2026-09-01",
        ]
    )
    assert "2026-08-31" in capsys.readouterr().out


def test_month_end_resumes_when_restarted_without_as_of(
    spark, example_warehouse, example_extract
):
    command = [
        "month-end",
        "--warehouse",
        example_warehouse.root,
        "--incoming",
        example_extract,
    ]
    with stopping_after(2):
        main([*command, "--as-of", "2025-09-30T12:00"])
    for _ in range(2):
        main(command)
    rejected_df = example_warehouse.read(tables.quarantine_of(tables.REPAYMENT_FEED))
    assert normalize_rows(rejected_df, "repayment_id", "outcome") == [
        (9, "unknown_loan")
    ]
    months_df = example_warehouse.read(tables.MONTHLY_SUMMARY).select("report_month")
    assert normalize_rows(months_df.distinct()) == [("2025-09",)]


@pytest.mark.parametrize("flags", [["--crlf"], ["--crlf", "--single-line"]])
def test_loads_csv_with_crlf_line_endings(spark, example_extract, tmp_path, flags):
    csv_dir = str(tmp_path / "csv")
    root = str(tmp_path / "warehouse")
    main(["export-csv", "--book", example_extract, "--to", str(tmp_path / "unix")])
    for file in (tmp_path / "unix").glob("*/*.csv"):
        Path(csv_dir, file.parent.name).mkdir(parents=True)
        content = file.read_bytes().replace(b"\n", b"\r\n")
        Path(csv_dir, file.parent.name, "rows.csv").write_bytes(content)
    main(["load-csv", "--warehouse", root, "--files", csv_dir, *flags])
    for table in tables.CORE_TABLES:
        source_df = Portfolio.from_folder(spark, example_extract).table(table)
        assert_same_rows(Warehouse(spark, root).read(table), source_df)


def test_command_cleans_up_staged_files(spark, awkward_extract, large_plans):
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    files_before = set(shared_dir.rglob("*.parquet"))
    main(["query", "allocate_payments", "--extract", awkward_extract])
    assert set(shared_dir.rglob("*.parquet")) <= files_before
