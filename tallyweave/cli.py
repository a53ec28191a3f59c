"""Command-line interface. Each command wraps a function and exposes its parameters as options."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyweave.catalog import QUERIES
from tallyweave.feeds import FEEDS, FeedPaths
from tallyweave.incremental import ledger, status, transactions
from tallyweave.jobs import close, intake, raw_tables, reports
from tallyweave.plans.chain import GATEWAY_KEYS, DRIVING_TABLES
from tallyweave.session import build_session
from tallyweave.sources.reports import FORMATS, SUMMARY_TABLE, SavedReport, write_report
from tallyweave.streaming import gateway, journal, landing, matching


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    format: str = "parquet",
    as_of: str | None = None,
) -> SavedReport | DataFrame:
    """Run a named query on a data directory, and save its result or show the first rows."""
    if as_of and "as_of" not in inspect.signature(QUERIES[name]).parameters:
        raise SystemExit(f"{name} does not depend on a date, so it takes no --as-of")
    result_df = QUERIES[name](spark, data_dir, **({"as_of": as_of} if as_of else {}))
    return write_report({name: result_df}, output, format) if output else result_df


COMMANDS: dict[str, Callable] = {
    "close": close.run_close,
    "gl-report": reports.run_gl_report,
    "checkout-report": reports.run_checkout_report,
    "transaction-report": reports.run_transaction_report,
    "cms-report": reports.run_cms_report,
    "presence-report": reports.run_presence_report,
    "chain-report": reports.run_chain_report,
    "choose-gateway-key": reports.run_gateway_key_choice,
    "statement": reports.run_statement,
    "text-handover": reports.run_text_handover,
    "check-files": intake.run_file_check,
    "scan-files": intake.run_file_scan,
    "load-files": raw_tables.run_raw_table_load,
    "presence-from-files": intake.run_presence_from_files,
    "quarantine-cells": intake.run_cell_quarantine,
    "sketch-keys": intake.run_key_sketches,
    "merge-status": status.run_match_status_upsert,
    "merge-transactions": transactions.run_txn_current_upsert,
    "merge-ledger": ledger.run_ledger_restatement,
    "stream-landing": landing.start_export_landing,
    "stream-gl-dedup": journal.start_gl_dedup,
    "stream-hourly-settlement": gateway.start_hourly_settlement,
    "stream-payments": gateway.start_payment_recon,
    "stream-completion": matching.start_match_completion,
    "stream-alerts": matching.start_unsettled_alerts,
    "query": run_query,
}
_CHOICES = {
    "format": FORMATS,
    "spine": DRIVING_TABLES,
    "gateway_key": GATEWAY_KEYS,
    "feed": [feed.name for feed in FEEDS],
    "name": QUERIES,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(_parser().parse_args(argv))
    if options["command"] == "list":
        for name, query in QUERIES.items():
            print(f"{name:30}{_get_docstring_summary(query)}")
        return
    job = COMMANDS[options["command"]]
    job_kwargs = {
        parameter.name: (
            FeedPaths(*(options[feed] for feed in FeedPaths._fields))
            if parameter.annotation is FeedPaths
            else options[parameter.name]
        )
        for parameter in _get_job_parameters(job)
    }
    _display_result(job(build_session(), **job_kwargs))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallyweave", description="Payment reconciliation on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(job), description=inspect.getdoc(job)
        )
        for parameter in _get_job_parameters(job):
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.annotation is FeedPaths:
        for feed in FeedPaths._fields:
            parser.add_argument(f"--{feed}", required=True, metavar="PATH")
    elif parameter.annotation is bool:
        parser.add_argument(flag, action="store_true")
    else:
        parser.add_argument(
            flag,
            type=int if parameter.annotation is int else str,
            choices=_CHOICES.get(parameter.name),
            metavar="QUERY" if parameter.name == "name" else None,
            default=parameter.default,
            required=parameter.default is parameter.empty,
        )


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job, eval_str=True).parameters.values())[1:]


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _display_result(result: SavedReport | StreamingQuery | DataFrame) -> None:
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(50, truncate=False)
    else:
        if SUMMARY_TABLE in result.tables:
            result.read(SUMMARY_TABLE).show(truncate=False)
        for table in result.tables:
            print(f"{table}: {result.location(table)}")
