"""Run loan portfolio analyses and servicing jobs on Spark."""

import argparse
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import date, datetime
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from loanlens.jobs import (
    aggregates,
    change_logs,
    enquiries,
    intake,
    loading,
    payments,
    penalties,
    servicing,
    statuses,
)
from loanlens.jobs.month_end import month_end_close
from loanlens.jobs.report_pack import publish_reports
from loanlens.jobs.verification import verify_warehouse
from loanlens.plans.lineage import staging
from loanlens.queries.catalog import all_queries
from loanlens.session import build_session
from loanlens.sources import tables
from loanlens.sources.parquet import read_table, stream_table
from loanlens.sources.schema import Table
from loanlens.sources.warehouse import Job, Snapshot, Warehouse
from loanlens.sql import register_stored
from loanlens.streaming.aggregates import (
    start_daily_balance_stream,
    start_ledger_change_stream,
    start_penalty_analysis_stream,
)
from loanlens.streaming.alerts import start_penalty_alert_stream
from loanlens.streaming.payments import start_repayment_stream
from loanlens.streaming.status_periods import start_status_period_stream

_LOGS = {
    "loan": tables.LOAN_CHANGES,
    "ledger": tables.LEDGER_CHANGES,
    "penalty": tables.PENALTY_CHANGES,
}
_STREAMS = {
    "repayments": (tables.REPAYMENT_FEED, start_repayment_stream),
    "penalty-alerts": (tables.PENALTY_CHANGES, start_penalty_alert_stream),
    "penalty-analysis": (tables.PENALTY_CHANGES, start_penalty_analysis_stream),
    "daily-balance": (tables.LEDGER, start_daily_balance_stream),
    "ledger-changes": (tables.LEDGER_CHANGES, start_ledger_change_stream),
    "status-periods": (tables.LOAN_CHANGES, start_status_period_stream),
}
_DATE_ARG_OPTIONS = {
    "type": date.fromisoformat,
    "required": True,
    "metavar": "YYYY-MM-DD",
}

# Shared argument definitions. Each command references the ones it accepts by name.
_ARGUMENTS = {
    "name": {
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "as shown by list-queries",
    },
    "statement": {"help": "Spark SQL over the tables, views and functions"},
    "stream": {"choices": _STREAMS},
    "logs": {"choices": _LOGS, "nargs": "+"},
    "batches": {
        "nargs": "+",
        "help": "Parquet files or folders of entries without ids",
    },
    "--book": {"required": True, "help": "a warehouse or an extract folder"},
    "--extract": {
        "required": True,
        "help": "folder with the core tables as <table>.parquet",
    },
    "--incoming": {"required": True, "help": "folder with new rows as <table>.parquet"},
    "--warehouse": {"required": True, "help": "folder of the stored tables"},
    "--files": {
        "required": True,
        "help": "folder with one folder of CSV files per table",
    },
    "--to": {"required": True, "help": "folder to publish in"},
    "--as-of": {"type": datetime.fromisoformat, "help": "the clock; by default, now"},
    "--run-id": {
        "help": "name of this run; a run that was committed under it is not repeated"
    },
    "--loan-ids": {"type": int, "nargs": "+", "help": "only these loans"},
    "--month": _DATE_ARG_OPTIONS,
    "--first-month": _DATE_ARG_OPTIONS,
    "--last-month": _DATE_ARG_OPTIONS,
    "--first-day": _DATE_ARG_OPTIONS,
    "--last-day": _DATE_ARG_OPTIONS,
    "--customer-id": {"type": int, "required": True},
    "--whole-batches": {
        "action": "store_true",
        "help": "one faulty row rejects its batch",
    },
    "--crlf": {"action": "store_true", "help": "lines end as on Windows"},
    "--single-line": {
        "action": "store_true",
        "help": "no value has a line break: split big files",
    },
    "--interval": {"help": 'keep running, with a batch every "5 minutes" or so'},
}


class Call(ExitStack):
    """Parsed arguments and resources for one command invocation. Cleans up staged data on exit."""

    def __init__(self, arguments: argparse.Namespace) -> None:
        super().__init__()
        self.arguments = arguments

    @cached_property
    def spark(self) -> SparkSession:
        session = SparkSession.getActiveSession() or build_session()
        self.enter_context(staging(session))
        return session

    @cached_property
    def as_of(self) -> datetime:
        return self.arguments.as_of or datetime.now()

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.arguments.warehouse)

    def stored_book(self) -> Snapshot:
        snapshot = Warehouse(self.spark, self.arguments.book).snapshot()
        return (
            snapshot
            if snapshot.parts
            else Snapshot.of_extract(self.spark, self.arguments.book)
        )

    def incoming(self, table: Table) -> DataFrame:
        return read_table(self.spark, self.arguments.incoming, table)

    def loan_ids(self) -> DataFrame | None:
        ids = self.arguments.loan_ids
        return self.spark.createDataFrame(zip(ids), "loan_id long") if ids else None

    def run(self, job: Job, *args: object, **kwargs: object) -> DataFrame | None:
        run_id = self.arguments.run_id or f"{self.arguments.command}/{uuid4().hex}"
        return self.warehouse.run(run_id, job, *args, **kwargs)


Command = Callable[[Call], DataFrame | None]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(*arg_names: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[command.__name__.replace("_", "-")] = command, arg_names
        return command

    return register


def _register_job(*arg_names: str) -> Callable[[Command], Command]:
    return _register_command("--warehouse", "--run-id", *arg_names)


@_register_command()
def list_queries(_call: Call) -> None:
    """List the built-in queries."""
    for name, query_def in all_queries().items():
        print(f"{name:32}{query_def.run.__doc__}")


@_register_command("name", "--extract")
def query(call: Call) -> DataFrame:
    """Run a built-in query on an extract."""
    return all_queries()[call.arguments.name].run(call.spark, call.arguments.extract)


@_register_command("statement", "--book", "--as-of")
def sql(call: Call) -> DataFrame:
    """Run a SQL statement."""
    register_stored(call.stored_book(), call.as_of)
    return call.spark.sql(call.arguments.statement)


@_register_command("--book", "--to", "--as-of")
def report_pack(call: Call) -> DataFrame:
    """Publish the standard reports."""
    return publish_reports(
        call.stored_book().portfolio(), call.arguments.to, call.as_of
    )


@_register_command("--warehouse", "--extract")
def create(call: Call) -> None:
    """Initialize a warehouse from an extract without copying the data."""
    Warehouse.over_extract(call.spark, call.arguments.warehouse, call.arguments.extract)


@_register_job("--files", "--crlf", "--single-line")
def load_csv(call: Call) -> DataFrame:
    """Overwrite the core tables from CSV files and report constraint violations."""
    dialect = {"lineSep": "\r\n"} if call.arguments.crlf else {}
    if call.arguments.single_line:
        dialect["multiLine"] = "false"
    return call.run(loading.load_portfolio_files, call.arguments.files, **dialect)


@_register_command("--book", "--to")
def export_csv(call: Call) -> None:
    """Export the core tables as CSV files."""
    loading.export_portfolio_files(call.stored_book().portfolio(), call.arguments.to)


@_register_job("--incoming", "--as-of")
def onboard_customers(call: Call) -> DataFrame:
    """Validate and add new customers."""
    return call.run(
        intake.onboard_customers, call.incoming(tables.CUSTOMER_INTAKE), call.as_of
    )


@_register_job("--incoming")
def book_loans(call: Call) -> DataFrame:
    """Validate and add new loans."""
    return call.run(intake.book_new_loans, call.incoming(tables.LOAN_INTAKE))


@_register_job("--incoming", "--as-of", "--whole-batches")
def post_repayments(call: Call) -> DataFrame:
    """Post the payment feed."""
    whole_batches = call.arguments.whole_batches
    job = payments.post_repayment_batches if whole_batches else payments.post_repayments
    return call.run(job, call.incoming(tables.REPAYMENT_FEED), call.as_of)


@_register_job("--incoming", "--as-of")
def post_penalties(call: Call) -> DataFrame:
    """Post penalties from the insert records in the penalty change log."""
    return call.run(
        penalties.post_penalties, call.incoming(tables.PENALTY_CHANGES), call.as_of
    )


@_register_job("batches", "--as-of")
def append_ledger(call: Call) -> None:
    """Assign ids and append ledger entries. Pass --run-id to avoid duplicates on a rerun."""
    batches = [call.spark.read.parquet(path) for path in call.arguments.batches]
    call.run(loading.append_ledger_entries, batches, call.as_of)


@_register_job("logs", "--incoming")
def apply_changes(call: Call) -> None:
    """Merge change logs and update the status history, alerts and aggregates."""
    logs = {f"{name}_log": call.incoming(_LOGS[name]) for name in call.arguments.logs}
    call.run(change_logs.apply_change_logs, **logs)


@_register_job("--as-of")
def mark_overdue(call: Call) -> DataFrame:
    """Apply the overdue rule to all stored payments."""
    return call.run(statuses.mark_overdue_loans, call.as_of)


@_register_job()
def flag_payments(call: Call) -> None:
    """Flag stored payments that are less than the installment amount."""
    call.run(payments.flag_stored_payments)


@_register_job()
def link_payments(call: Call) -> DataFrame:
    """Link stored payments with no installment reference to the nearest installment."""
    return call.run(payments.link_stored_payments)


@_register_job("--as-of")
def raise_alerts(call: Call) -> None:
    """Backfill missing alerts for stored penalties."""
    call.run(penalties.alert_on_stored_penalties, call.as_of)


@_register_job("--as-of", "--loan-ids")
def close_loans(call: Call) -> DataFrame:
    """Close the loans that are paid in full."""
    return call.run(servicing.close_fully_paid_loans, call.as_of, call.loan_ids())


@_register_job("--as-of", "--loan-ids")
def charge_prepayments(call: Call) -> DataFrame:
    """Apply prepayment penalties to loans that were settled early."""
    return call.run(servicing.apply_prepayment_penalty, call.as_of, call.loan_ids())


@_register_job("--month", "--as-of")
def write_statements(call: Call) -> None:
    """Write or replace one month's statements."""
    call.run(servicing.write_monthly_statements, [call.arguments.month], call.as_of)


@_register_command("--warehouse", "--first-month", "--last-month", "--as-of")
def backfill_statements(call: Call) -> None:
    """Backfill statements for months that have none."""
    first_month = call.arguments.first_month
    last_month = call.arguments.last_month
    servicing.backfill_monthly_statements(
        call.warehouse, first_month, last_month, call.as_of
    )


@_register_command("--warehouse", "--incoming", "--as-of")
def month_end(call: Call) -> DataFrame:
    """Run the month-end close. Rerun the command to resume it."""
    feed_df = call.incoming(tables.REPAYMENT_FEED)
    return month_end_close(call.warehouse, feed_df, call.arguments.as_of)


@_register_job()
def write_customer_statements(call: Call) -> None:
    """Overwrite all customer statements."""
    call.run(enquiries.write_customer_statements)


@_register_command("--warehouse", "--customer-id")
def customer_statement(call: Call) -> DataFrame:
    """Show one customer's stored statement."""
    statement_df = enquiries.get_customer_statement(
        call.warehouse.snapshot(), call.arguments.customer_id
    )
    return statement_df.orderBy("line_no")


@_register_command("--book", "--first-day", "--last-day")
def falling_due(call: Call) -> DataFrame:
    """List loans in repayment that mature within a date range."""
    start_date = call.arguments.first_day
    end_date = call.arguments.last_day
    return enquiries.get_maturing_loans(call.stored_book(), start_date, end_date)


@_register_job()
def build_aggregates(call: Call) -> None:
    """Materialize the daily balance and penalty totals. Later jobs keep them up to date."""
    call.run(aggregates.build_aggregates)


@_register_job()
def cluster(call: Call) -> None:
    """Cluster the large tables for efficient lookups and updates."""
    call.run(loading.write_clustered_tables)


@_register_job()
def compact(call: Call) -> None:
    """Compact the small files produced by appends and streaming writes."""
    call.run(loading.compact_tables)


@_register_command("stream", "--warehouse", "--incoming", "--interval")
def stream(call: Call) -> None:
    """Stream incoming files until caught up, or indefinitely with --interval."""
    table, start_stream = _STREAMS[call.arguments.stream]
    source_df = stream_table(call.spark, call.arguments.incoming, table)
    start_stream(
        call.warehouse, source_df, interval=call.arguments.interval
    ).awaitTermination()


@_register_command("--warehouse")
def verify(call: Call) -> DataFrame:
    """List constraint violations and incorrect rows in the materialized aggregates."""
    return verify_warehouse(call.warehouse.snapshot())


@_register_command("--warehouse")
def list_superseded(call: Call) -> DataFrame:
    """List warehouse data files that the latest commit does not reference."""
    return loading.find_unreferenced_files(call.warehouse)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, and show its result or write it as Parquet."""
    parser = argparse.ArgumentParser(prog="loanlens", description=__doc__)
    parser.add_argument(
        "--output", help="write the whole result to this new folder, as Parquet"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (command, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])

    args = parser.parse_args(argv)
    command, _ = _COMMANDS[args.command]
    with Call(args) as call:
        result = command(call)
        if result is not None and args.output:
            result.write.parquet(args.output)
        elif result is not None:
            result.show(30, truncate=False)
