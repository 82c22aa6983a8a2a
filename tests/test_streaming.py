"""Tests that streams match single-batch results despite out-of-order input and crashes."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loanlens import Warehouse
from loanlens.jobs.statuses import set_statuses
from loanlens.queries.postings import POST_REPAYMENTS_SQL
from loanlens.sources import tables
from loanlens.sources.parquet import stream_table, table_path
from loanlens.streaming.payments import (
    start_repayment_stream,
    streamed_payments_by_loan,
)
from tests.example import NOON
from tests.support import normalize_rows

N_BATCHES = 3


class CrashingWarehouse(Warehouse):
    """Warehouse that fails once after committing batch 0 and once before committing batch 1."""

    def __init__(self, spark, root):
        super().__init__(spark, root)
        self.stops = [(0, "after"), (1, "before")]

    def run_batch(self, stream, batch_id, job, *args):
        def crash_if_scheduled(phase):
            if (batch_id, phase) in self.stops:
                self.stops.remove((batch_id, phase))
                raise OSError("the job was stopped")

        def run_job_with_crash(draft):
            job(draft, *args)
            crash_if_scheduled("before")

        super().run_batch(stream, batch_id, run_job_with_crash)
        crash_if_scheduled("after")


def run_with_crashes(spark, extract_dir, work_dir, start_stream, table):
    arrow_table = pq.read_table(table_path(extract_dir, table))
    landing_dir = Path(table_path(work_dir, table))
    landing_dir.mkdir()
    for batch_id in range(N_BATCHES):
        row_indices = list(range(batch_id, len(arrow_table), N_BATCHES))
        pq.write_table(
            arrow_table.take(row_indices), landing_dir / f"{batch_id}.parquet"
        )

    warehouse = CrashingWarehouse.over_extract(
        spark, f"{work_dir}/warehouse", extract_dir
    )
    source_df = stream_table(spark, str(work_dir), table, files_per_batch=1)
    while warehouse.stops:
        with pytest.raises(StreamingQueryException, match="stopped"):
            start_stream(warehouse, source_df).awaitTermination()
    start_stream(warehouse, source_df).awaitTermination()
    return warehouse.snapshot()


def test_payment_summary_ignores_status_history_from_other_jobs(
    spark, example_warehouse, example_extract
):
    changes = [(1, "prepaid"), (3, "active")]
    prior_changes_df = spark.createDataFrame(changes, "loan_id long, new_status string")
    example_warehouse.run("earlier", set_statuses, prior_changes_df, NOON)
    feed_df = stream_table(spark, example_extract, tables.REPAYMENT_FEED)
    start_repayment_stream(example_warehouse, feed_df).awaitTermination()
    summary_df = streamed_payments_by_loan(example_warehouse.snapshot())
    assert normalize_rows(
        summary_df, "loan_id", "old_status", "new_status", "n_history"
    ) == [
        (1, "prepaid", "overdue", 1),
        (3, "active", "active", 0),
        (4, "closed", "overdue", 1),
    ]
