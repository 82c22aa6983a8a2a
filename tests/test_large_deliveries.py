"""Tests that change logs too large to broadcast are applied without shuffling whole tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loanlens import Warehouse
from loanlens.jobs import aggregates, loading, writes
from loanlens.jobs.change_logs import apply_change_logs, with_last_change_id
from loanlens.operators import views
from loanlens.queries.maintenance import MERGE_LEDGER_CHANGES_SQL
from loanlens.sources.files import path_of
from loanlens.sources.parquet import read_table, stream_table
from loanlens.sources.tables import DAILY_BALANCE, LEDGER, LEDGER_CHANGES
from loanlens.streaming.aggregates import start_ledger_change_stream
from tests.example import SENT_AT
from tests.support import (
    assert_same_rows,
    get_operator_row_counts,
    run_sql,
    shuffled_by_writes,
    write_extract,
)

N_ENTRIES = 12_000
N_LOANS = 1000


def make_ledger_entry(n, amount=100, months_later=0):
    transaction_date = f"2024-{(n + months_later) % 3 + 1:02}-{n // N_LOANS + 1:02}"
    return n, n % N_LOANS, "repayment", amount, transaction_date if n % 500 else None


@pytest.fixture(scope="module")
def extract(tmp_path_factory):
    changes = [
        *(
            ("update", *make_ledger_entry(n, 70, months_later=1))
            for n in range(0, N_ENTRIES, 200)
        ),
        *(("delete", *make_ledger_entry(n)) for n in range(0, N_ENTRIES, 250)),
        *(("insert", *make_ledger_entry(n)) for n in range(N_ENTRIES, N_ENTRIES + 40)),
    ]
    return write_extract(
        tmp_path_factory.mktemp("book"),
        bank_loan_accounts=[(i, i // 2) for i in range(N_LOANS)],
        bank_transactions=[make_ledger_entry(n) for n in range(N_ENTRIES)],
        ledger_changes=[(n, SENT_AT, *change) for n, change in enumerate(changes)],
    )


@pytest.fixture
def warehouse(spark, extract, tmp_path, large_plans):
    ledger_warehouse = Warehouse.over_extract(
        spark, str(tmp_path / "100% a warehouse"), extract
    )
    ledger_warehouse.run(
        "store", loading.store_table, LEDGER, read_table(spark, extract, LEDGER)
    )
    return ledger_warehouse


def local_files(df):
    return [path_of(file).removeprefix("file:") for file in df.inputFiles()]


def test_micro_batch_avoids_full_shuffle_of_ledger_and_daily_balance(
    spark, warehouse, extract
):
    warehouse.run("build", aggregates.build_daily_balance)
    stream_df = stream_table(spark, extract, LEDGER_CHANGES)
    with shuffled_by_writes() as shuffle_counts:
        start_ledger_change_stream(warehouse, stream_df).awaitTermination()
    assert max(shuffle_counts) < N_ENTRIES / 10

    snapshot = warehouse.snapshot()
    assert_same_rows(
        with_last_change_id(snapshot, LEDGER),
        run_sql(extract, MERGE_LEDGER_CHANGES_SQL),
    )
    assert_same_rows(
        snapshot.read(DAILY_BALANCE), views.daily_balance(snapshot.portfolio())
    )


def test_batched_rewrite_writes_each_row_once_to_sorted_monthly_partitions(
    spark, warehouse, extract, monkeypatch
):
    monkeypatch.setattr(writes, "REWRITE_BYTES_PER_CORE", 1)
    warehouse.run(
        "merge",
        apply_change_logs,
        ledger_log=read_table(spark, extract, LEDGER_CHANGES),
    )

    snapshot = warehouse.snapshot()
    assert_same_rows(
        with_last_change_id(snapshot, LEDGER),
        run_sql(extract, MERGE_LEDGER_CHANGES_SQL),
    )
    partition_dir = F.format_string("/period=%d/", LEDGER.layout.period())
    assert (
        snapshot.read(LEDGER)
        .filter(~F.col("_metadata.file_path").contains(partition_dir))
        .isEmpty()
    )
    for file in map(pq.ParquetFile, local_files(snapshot.read(LEDGER))):
        rows = file.read()
        assert rows == rows.sort_by(
            [(name, "ascending") for name in LEDGER.layout.sort_by]
        )
        assert file.metadata.row_group(0).column(0).compression == "ZSTD"


def test_merge_and_read_back_shuffle_few_ledger_rows(spark, warehouse, extract):
    changes_df = read_table(spark, extract, LEDGER_CHANGES)
    with shuffled_by_writes() as shuffle_counts:
        warehouse.run("merge", apply_change_logs, ledger_log=changes_df)
    merged_df = with_last_change_id(warehouse.snapshot(), LEDGER)
    shuffle_counts += get_operator_row_counts(
        merged_df, "Exchange", "shuffleRecordsWritten"
    )
    assert sum(shuffle_counts) < N_ENTRIES / 4
    assert_same_rows(merged_df, run_sql(extract, MERGE_LEDGER_CHANGES_SQL))

    warehouse.run("merge again", apply_change_logs, ledger_log=changes_df)
    assert_same_rows(with_last_change_id(warehouse.snapshot(), LEDGER), merged_df)
