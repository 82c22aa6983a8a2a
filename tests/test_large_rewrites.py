"""Tests that rewriting a ledger skewed toward recent months limits the data each task sorts."""

from functools import partial
from threading import Barrier

import pyarrow.parquet as pq
import pytest

from loanlens import Warehouse
from loanlens.jobs import writes
from loanlens.jobs.change_logs import apply_change_logs
from loanlens.plans.concurrency import run_concurrently
from loanlens.sources.layout import Part
from loanlens.sources.tables import LEDGER, LEDGER_CHANGES
from tests.example import SENT_AT
from tests.support import (
    arrow_table,
    assert_same_rows,
    create_df,
    settings,
    written_per_task,
)

BUSY_MONTH = 1000


def make_monthly_entries(month, n_entries):
    transaction_date = f"{1990 + month // 12}-{month % 12 + 1:02}-01"
    return [
        (month * BUSY_MONTH + n, n, "repayment", 100, transaction_date)
        for n in range(n_entries)
    ]


def create_warehouse(spark, base_dir, monthly_entries):
    """Create a warehouse with one ledger file in ``base_dir`` for each list of entries."""
    parts = []
    for entries in monthly_entries:
        rows = arrow_table(LEDGER, entries)
        period = LEDGER.layout.period_of(rows["transaction_date"][0].as_py())
        pq.write_table(rows, base_dir / f"{period}.parquet")
        parts.append(Part(f"file:{base_dir}/{period}.parquet", period))
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    warehouse.run("adopt", lambda draft: draft.parts.update({LEDGER.name: parts}))
    return warehouse


@pytest.mark.parametrize("limit", ["bytes", "rows"])
def test_large_monthly_partitions_are_spread_across_tasks(
    spark, tmp_path, monkeypatch, limit
):
    n_large_months = 2 * spark.sparkContext.defaultParallelism
    month_sizes = [1] * 2 * n_large_months + [BUSY_MONTH] * n_large_months
    monthly_entries = [
        make_monthly_entries(*month_and_size)
        for month_and_size in enumerate(month_sizes)
    ]
    warehouse = create_warehouse(spark, tmp_path, monthly_entries)
    max_file_bytes = max(file.stat().st_size for file in tmp_path.glob("*.parquet"))
    if limit == "bytes":
        monkeypatch.setattr(writes, "REWRITE_BYTES_PER_CORE", max_file_bytes * 3 // 2)
    else:
        total_bytes = sum(file.stat().st_size for file in tmp_path.glob("*.parquet"))
        monkeypatch.setattr(writes, "REWRITE_BYTES_PER_CORE", total_bytes - 1)
        monkeypatch.setattr(writes, "REWRITE_ROWS_PER_CORE", BUSY_MONTH)

    deletions = [
        (n, SENT_AT, "delete", *entries[0]) for n, entries in enumerate(monthly_entries)
    ]
    new_entry = (-1, 7, "interest", 5, None)
    changes_df = create_df(
        spark,
        LEDGER_CHANGES,
        [*deletions, (len(monthly_entries), SENT_AT, "insert", *new_entry)],
    )
    with settings(
        spark, {"spark.sql.files.openCostInBytes": "100"}
    ), written_per_task() as rows_per_task:
        warehouse.run("merge", apply_change_logs, ledger_log=changes_df)

    assert max(rows_per_task) <= BUSY_MONTH
    remaining_entries = [entry for entries in monthly_entries for entry in entries[1:]]
    assert_same_rows(
        warehouse.read(LEDGER), arrow_table(LEDGER, [*remaining_entries, new_entry])
    )


def test_concurrent_file_rewrites_do_not_lose_updates(spark, tmp_path):
    monthly_entries = [make_monthly_entries(month, 3) for month in range(3)]
    warehouse = create_warehouse(spark, tmp_path, monthly_entries)
    start_barrier = Barrier(2, timeout=60)

    def drop_first_loan(df):
        start_barrier.wait()
        return df.filter("loan_id > 0")

    def rewrite_two_months(draft):
        files = sorted(draft.read(LEDGER).inputFiles())[:2]
        rewrite = partial(draft.rewrite_files, LEDGER, change=drop_first_loan)
        run_concurrently(spark, *(partial(rewrite, [file]) for file in files))

    warehouse.run("rewrite", rewrite_two_months)
    remaining_entries = [
        *monthly_entries[0][1:],
        *monthly_entries[1][1:],
        *monthly_entries[2],
    ]
    assert_same_rows(warehouse.read(LEDGER), arrow_table(LEDGER, remaining_entries))
