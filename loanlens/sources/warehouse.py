"""A directory of Parquet tables with atomic multi-table commits.

Posting one payment can modify four tables, and a job can fail at any point. Jobs therefore write
only to new directories, then publish them atomically in a numbered commit file that lists the
current parts of every table. A failed job has no visible effect, and a committed job is not rerun.
Stored files are never overwritten or deleted. A warehouse supports one writer at a time.
"""

from collections.abc import Callable, Collection
from dataclasses import replace
from datetime import date
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.plans.lineage import materialize, new_staging_path, staging
from loanlens.sources.commits import Commit, CommitLog, Run
from loanlens.sources.files import FileSystemClient, path_of
from loanlens.sources.layout import (
    Part,
    WriteDistribution,
    write_by_period,
    write_unpartitioned,
)
from loanlens.sources.parquet import table_path
from loanlens.sources.portfolio import Portfolio
from loanlens.sources.schema import Table
from loanlens.sources.tables import CORE_TABLES

# Metadata column holding each row's source file path.
FILE_COLUMN = "_file"


class ConcurrentRunError(RuntimeError):
    """Another job committed first. Nothing was published, so the job can be retried."""


class Snapshot:
    """A read-only view of the tables as of one commit."""

    def __init__(self, spark: SparkSession, parts: dict[str, list[Part]]) -> None:
        self.spark = spark
        self.parts = dict(parts)

    @classmethod
    def of_extract(cls, spark: SparkSession, extract_dir: str) -> "Snapshot":
        """Create a snapshot that reads an extract's core tables in place."""
        extract_dir = FileSystemClient(spark).qualify(extract_dir)
        return cls(
            spark,
            {
                table.name: [Part(table_path(extract_dir, table))]
                for table in CORE_TABLES
            },
        )

    def has(self, table: Table) -> bool:
        """Return whether ``table`` has been written, even if it is empty."""
        return table.name in self.parts

    def periods(self, table: Table) -> set[int]:
        """Return the periods for which ``table`` has partitions."""
        return {part.period for part in self._parts_of(table)} - {None}

    def read(self, table: Table) -> DataFrame:
        """Read all rows of ``table``. Columns missing from older files are read as null."""
        return self._scan(table, self._parts_of(table))

    def read_between(self, table: Table, start_date: date, end_date: date) -> DataFrame:
        """Read rows from ``start_date`` to ``end_date`` inclusive, pruning other partitions."""
        layout = table.layout
        periods = range(layout.period_of(start_date), layout.period_of(end_date) + 1)
        df = self._scan(table, self._parts_of(table, periods))
        return df.filter(
            F.col(layout.date_column).cast("date").between(start_date, end_date)
        )

    def read_located(
        self, table: Table, periods: Collection[int] | None = None
    ) -> DataFrame:
        """Read ``table`` with ``FILE_COLUMN``. ``periods`` prunes partitions but not rows."""
        parts = self._parts_of(table, periods)
        file_path = (
            F.col("_metadata.file_path") if parts else F.lit(None).cast("string")
        )
        return self._scan(table, parts).withColumn(FILE_COLUMN, file_path)

    def portfolio(self) -> Portfolio:
        """Return the current loan portfolio, isolated from later changes."""
        return Portfolio(Snapshot(self.spark, self.parts).read)

    def _parts_of(
        self, table: Table, periods: Collection[int] | None = None
    ) -> list[Part]:
        return [
            part
            for part in self.parts.get(table.name, [])
            if periods is None or part.period is None or part.period in periods
        ]

    def _scan(self, table: Table, parts: list[Part]) -> DataFrame:
        if not parts:
            return table.empty(self.spark)
        return self.spark.read.schema(table.schema).parquet(
            *(part.path for part in parts)
        )


class Transaction(Snapshot):
    """A running job's view of the tables: a snapshot plus its own uncommitted changes.

    Threads may concurrently modify different tables, or different files of the same table
    through ``rewrite_files``.
    """

    def __init__(
        self, spark: SparkSession, base: Commit, root: str, report_path: str
    ) -> None:
        super().__init__(spark, base.tables)
        self._root = root
        self._report_path = report_path
        self._changing_parts = Lock()
        self.commit_number = base.number + 1
        self.report: DataFrame | None = None

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for reuse within the job, which also provides size statistics."""
        return materialize(df)

    def record(self, report: DataFrame) -> DataFrame:
        """Write the job's single report and return the stored copy for downstream use."""
        self.report = materialize(report, self._report_path)
        return self.report

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df``, partitioning by period only if the stored table is already partitioned."""
        self.rewrite_files(table, (), lambda _: df)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        distribution: WriteDistribution = WriteDistribution.BALANCED,
    ) -> None:
        """Replace the entire contents of ``table`` with ``df``."""
        self.parts[table.name] = self._write(table, df, distribution)

    def rewrite(
        self,
        table: Table,
        periods: Collection[int],
        change: Callable[[DataFrame], DataFrame],
        distribution: WriteDistribution = WriteDistribution.BALANCED,
    ) -> None:
        """Apply ``change`` to the parts that may contain ``periods``, leaving the rest unchanged.

        ``change`` may also receive rows from other periods, and may return rows for any period.
        """
        affected_parts = self._parts_of(table, periods)
        unchanged_parts = [
            part for part in self._parts_of(table) if part not in affected_parts
        ]
        new_parts = self._write(
            table, change(self._scan(table, affected_parts)), distribution
        )
        self.parts[table.name] = unchanged_parts + new_parts

    def rewrite_files(
        self,
        table: Table,
        files: Collection[str],
        change: Callable[[DataFrame], DataFrame],
        distribution: WriteDistribution = WriteDistribution.BALANCED,
    ) -> None:
        """Apply ``change`` to ``files`` (``FILE_COLUMN`` values), leaving other files unchanged."""
        affected_paths = set(map(path_of, files))
        with self._changing_parts:
            if self.has(table):
                self.parts[table.name] = self._parts_down_to(table, affected_paths)
            affected_parts = [
                part for part in self._parts_of(table) if part.path in affected_paths
            ]
        if unknown_paths := affected_paths - {part.path for part in affected_parts}:
            raise ValueError(
                f"{min(unknown_paths)} is not a current file of {table.name}"
            )
        df = change(self._scan(table, affected_parts))
        if self.periods(table):
            new_parts = self._write(table, df, distribution)
        else:
            new_parts = write_unpartitioned(table.conform(df), self._new_folder(table))
        with self._changing_parts:
            unchanged_parts = [
                part
                for part in self._parts_of(table)
                if part.path not in affected_paths
            ]
            self.parts[table.name] = unchanged_parts + new_parts

    def _parts_down_to(self, table: Table, files: Collection[str]) -> list[Part]:
        """Return the table's parts, expanding directories containing ``files`` into file parts."""
        parent_dirs = {
            file[:end] for file in files for end, char in enumerate(file) if char == "/"
        }
        parts = []
        for part in self._parts_of(table):
            if part.path in parent_dirs:
                file_paths = sorted(
                    map(path_of, self._scan(table, [part]).inputFiles())
                )
                parts += [Part(path, part.period) for path in file_paths]
            else:
                parts.append(part)
        return parts

    def _write(
        self, table: Table, df: DataFrame, distribution: WriteDistribution
    ) -> list[Part]:
        df = table.conform(df)
        output_dir = self._new_folder(table)
        if table.layout is None:
            return write_unpartitioned(df, output_dir)
        return write_by_period(df, output_dir, table.layout, distribution)

    def _new_folder(self, table: Table) -> str:
        return f"{self._root}/{table.name}/{uuid4().hex}"


def collect_periods(table: Table, df: DataFrame) -> set[int]:
    """Collect the distinct partition values in ``df``, at most one per calendar month or year."""
    return set(df.agg(F.collect_set(table.layout.period())).first()[0])


Job = Callable[..., None]


class Warehouse:
    """Transactional tables under ``root``, on any file system that supports atomic renames."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = FileSystemClient(spark).qualify(root)
        self._log = CommitLog(FileSystemClient(spark), f"{self.root}/commits")

    @classmethod
    def over_extract(
        cls, spark: SparkSession, root: str, extract_dir: str
    ) -> "Warehouse":
        """Initialize a warehouse from the core tables in ``extract_dir`` without copying them.

        The extract is never modified and must stay in place. An existing warehouse is unchanged.
        """
        warehouse = cls(spark, root)
        if warehouse._log.latest().number == 0:
            warehouse._commit(
                Commit(), tables=Snapshot.of_extract(spark, extract_dir).parts
            )
        return warehouse

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the tables as of the latest commit."""
        return Snapshot(self.spark, self._log.latest().tables)

    def read(self, table: Table) -> DataFrame:
        """Read ``table`` as of the latest commit."""
        return self.snapshot().read(table)

    def run(
        self, run_id: str, job: Job, *args: object, **kwargs: object
    ) -> DataFrame | None:
        """Call ``job(txn, *args, **kwargs)``, commit its changes and return its report.

        ``run_id`` is the idempotency key for a unit of work, such as one input batch. If it is
        already committed, the job is skipped and the stored report returned, so retries are safe.
        """
        latest = self._log.latest()
        run = self._log.finished(run_id, latest)
        if run is None:
            report_path = f"{self.root}/reports/{uuid4().hex}"
            txn = Transaction(self.spark, latest, self.root, report_path)
            with staging(self.spark):
                job(txn, *args, **kwargs)
            report_metadata = (
                () if txn.report is None else (report_path, txn.report.schema.toDDL())
            )
            run = Run(run_id, *report_metadata)
            self._commit(latest, tables=txn.parts, run=run)
        if run.report_path is None:
            return None
        return self.spark.read.schema(run.report_schema).parquet(run.report_path)

    def has_run(self, run_id: str) -> bool:
        """Return whether a run has been committed under ``run_id``."""
        return self._log.finished(run_id, self._log.latest()) is not None

    def run_batch(self, stream: str, batch_id: int, job: Job, *args: object) -> None:
        """Run and commit one micro-batch of ``stream``, skipping it if already committed."""
        latest = self._log.latest()
        if batch_id <= latest.batches.get(stream, -1):
            return
        with staging(self.spark):
            txn = Transaction(
                self.spark, latest, self.root, new_staging_path(self.spark)
            )
            job(txn, *args)
        batches = {**latest.batches, stream: batch_id}
        self._commit(latest, tables=txn.parts, batches=batches, run=None)

    def checkpoint_location(self, stream: str) -> str:
        """Return the stream's checkpoint path. Raise if it was lost, as batch IDs would restart."""
        path = f"{self.root}/streams/{stream}"
        if stream in self._log.latest().batches and not FileSystemClient(
            self.spark
        ).exists(path):
            raise FileNotFoundError(
                f"stream {stream!r} has committed batches but no checkpoint"
            )
        return path

    def _commit(self, latest: Commit, **changes: object) -> None:
        try:
            self._log.append(latest, replace(latest, **changes))
        except FileExistsError as error:
            raise ConcurrentRunError(
                f"another job changed {self.root} meanwhile"
            ) from error
