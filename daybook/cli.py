"""Billing, attendance and mileage reports from time logs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections import ChainMap
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daybook.jobs import (
    book_merging,
    config_upkeep,
    entry_loading,
    month_end,
    monthly_run,
    report_tables,
    withdrawal,
)
from daybook.plans import (
    configuration,
    distance_tables,
    entries,
    hours,
    insights,
    reporting,
    travel,
    uploads,
)
from daybook.session import build_session
from daybook.sinks.changes import changed_rows
from daybook.sinks.extracts import write_monthly
from daybook.sinks.store import Store
from daybook.sources import inbox
from daybook.sources.tables import TableFolder, read_table
from daybook.sources.uploads import read_files, read_upload_tree
from daybook.streaming import jobs as streams
from daybook.vocabulary import DEFAULT_RULES, Rules
from daybook.worklog import Worklog
from daybook.workspace import scratch

_QUERY_MODULES = (
    uploads,
    configuration,
    entries,
    hours,
    travel,
    reporting,
    distance_tables,
    insights,
)
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in _QUERY_MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

_JOBS = {
    "report-tables": report_tables.publish_reports,
    "summary": report_tables.publish_summary,
    "active-only": report_tables.publish_active_only,
    "workbooks": monthly_run.export_workbooks,
    "live-workbooks": partial(monthly_run.export_workbooks, live=True),
    "issue-workbooks": monthly_run.issue_workbooks,
    "load-and-summarize": withdrawal.publish_loaded_summary,
    "close-month": month_end.close_month,
    "audit-files": monthly_run.write_audit_files,
    "load-config": config_upkeep.load_config_books,
    "export-config": config_upkeep.export_config_books,
    "complete-distances": config_upkeep.complete_distance_matrix,
    "backfill-distances": config_upkeep.backfill_distances,
    "append-distances": config_upkeep.append_distance_pairs,
    "repair-distances": config_upkeep.repair_missing_distances,
    "replace-distances": config_upkeep.replace_distance_table,
}
_INGESTION_JOBS = "load-and-summarize", "close-month"

_CONFIGURED_STREAMS = {
    "project-hours": streams.project_hours,
    "daily-attendance": streams.daily_attendance,
    "travel-summary": streams.travel_summary,
    "missing-pairs": streams.missing_pairs,
}
_PLAIN_STREAMS = {
    "inbox": streams.ingest_inbox,
    "arrival-quality": streams.arrival_quality,
}

_TABLES_HELP = "folder that holds <table>.parquet"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a workbook failed or a report run wrote none."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("daybook").setLevel(logging.INFO)
    if args.command is _list_queries:
        return _list_queries()
    with scratch():
        return (
            args.command(SparkSession.getActiveSession() or build_session(), args) or 0
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="daybook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *options: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for add_option in options:
            add_option(subparser)
        return subparser

    report = add_command("report", _report, _file_options, _out_option, _rule_options)
    report.add_argument(
        "--live", action="store_true", help="write formulas instead of values"
    )
    add_command("merge-distances", _merge_distances, _file_options, _out_option)
    sheet = add_command("sheet", _sheet, _file_options, _result_options)
    sheet.add_argument(
        "--name", default=1, help="the sheet to read instead of the first"
    )
    sheet.add_argument(
        "--columns", nargs="+", help="give rows under these headers, not cells"
    )

    add_command("load-inbox", _load_inbox, _tables_option, _out_option)
    add_command("withdraw", _withdraw, _out_option).add_argument(
        "file_ids", nargs="+", type=int
    )
    worklog_options = _tables_option, _store_option, _out_option, _rule_options
    add_command("run", _run_job, *worklog_options).add_argument("job", choices=_JOBS)
    add_command("refresh", _refresh, *worklog_options).add_argument(
        "--since",
        required=True,
        type=datetime.fromisoformat,
        help="ISO date or date and time",
    )

    stream = add_command("stream", _stream, _store_option, _out_option, _rule_options)
    stream.add_argument("job", choices=[*_CONFIGURED_STREAMS, *_PLAIN_STREAMS])
    stream.add_argument(
        "--arrivals", required=True, help="folder in which Parquet files appear"
    )
    stream.add_argument("--tables", default=".", help=_TABLES_HELP)
    stream.add_argument(
        "--every", help='keep running at this interval, such as "5 minutes"'
    )

    add_command("queries", _list_queries)
    query = add_command("query", _query, _tables_option, _result_options)
    query.add_argument("name", choices=QUERIES, metavar="name")

    show = add_command("show", _show, _result_options)
    show.add_argument("store", help="a job's output folder")
    show.add_argument("table", nargs="?")
    show.add_argument("--version", type=int, help="an earlier version")
    show.add_argument(
        "--changes-since",
        type=int,
        metavar="VERSION",
        help="only rows added or removed since then",
    )
    show.add_argument(
        "--unused", action="store_true", help="list folders that hold only old data"
    )
    return parser


def _file_options(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--files", nargs="+", help="one person's files; later ones override"
    )
    source.add_argument(
        "--uploads", help="folder that holds <team_id>/<worker_id>/<file>"
    )
    source.add_argument("--tables", help=_TABLES_HELP)


def _tables_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--tables", required=True, help=_TABLES_HELP)


def _store_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--store",
        action="append",
        default=[],
        help="prefer the tables published in this store",
    )


def _out_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--out", required=True, help="output folder")


def _rule_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--alias-hops",
        type=int,
        default=DEFAULT_RULES.alias_hops,
        help="0 bills names as typed",
    )
    parser.add_argument(
        "--whole-names", action="store_true", help="filters match whole names only"
    )
    parser.add_argument(
        "--more-time-formats",
        action="store_true",
        help="also read 3/11/25, 9:00 PM and ISO with T",
    )


def _result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--save", help="write the whole result to this new folder")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")


def _build_rules(args: argparse.Namespace) -> Rules:
    return Rules(
        alias_hops=args.alias_hops,
        whole_names=args.whole_names,
        more_time_formats=args.more_time_formats,
    )


def _read_uploaded_files(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame | None]:
    """Return the uploaded files and any files outside the expected directory layout."""
    if args.uploads:
        return read_upload_tree(spark, args.uploads)
    if args.files:
        return read_files(spark, args.files), None
    return read_table(spark, args.tables, "inbox_files"), None


def _load_worklog(
    spark: SparkSession, args: argparse.Namespace, *, loaded: bool = True
) -> Worklog:
    """Build the worklog. Ingestion jobs must pass ``loaded=False`` to avoid duplicating uploads."""
    stores = [Store(spark, path) for path in args.store]
    tables = ChainMap({}, *stores, TableFolder(spark, args.tables))
    if loaded and entry_loading.ENTRIES in tables:
        tables["time_entries"] = inbox.to_time_entries(tables[entry_loading.ENTRIES])
    return Worklog(tables, _build_rules(args))


def _get_exit_code(
    spark: SparkSession,
    output_dir: str,
    failures_table: str = monthly_run.FAILED_WORKBOOKS,
) -> int:
    return int(not Store(spark, output_dir)[failures_table].isEmpty())


def _save_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        write_monthly(df, args.save, args.format)
    else:
        df.show(truncate=60)


def _report(spark: SparkSession, args: argparse.Namespace) -> int:
    """Turn uploaded files into a workbook per worker and month."""
    files, misplaced_files = _read_uploaded_files(spark, args)
    renames = read_table(spark, args.tables, "project_renames") if args.tables else None
    workbooks = monthly_run.run(
        files,
        args.out,
        renames,
        _build_rules(args),
        live=args.live,
        stray_files=misplaced_files,
    )
    workbooks.show(truncate=False)
    return 1 if workbooks.isEmpty() else _get_exit_code(spark, args.out)


def _merge_distances(spark: SparkSession, args: argparse.Namespace) -> int:
    """Merge each team's distance file into its configuration workbook."""
    workbooks = book_merging.merge_distance_files(
        _read_uploaded_files(spark, args)[0], args.out
    )
    workbooks.show(truncate=False)
    return int(workbooks.isEmpty() or not workbooks.filter("NOT is_merged").isEmpty())


def _sheet(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show or save one sheet from each file."""
    _save_or_show(
        inbox.read_sheet(_read_uploaded_files(spark, args)[0], args.name, args.columns),
        args,
    )


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove previously loaded uploads from the published entries and reports."""
    withdrawal.withdraw_files(spark, args.out, args.file_ids).show()


def _load_inbox(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load newly uploaded exports into the stored entries."""
    tables = TableFolder(spark, args.tables)
    entry_loading.load_inbox(tables["time_entries"], tables["inbox_files"], args.out)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> int:
    """Publish reports, or a new version of the configuration."""
    _JOBS[args.job](
        _load_worklog(spark, args, loaded=args.job not in _INGESTION_JOBS), args.out
    )
    if args.job == "export-config":
        return _get_exit_code(spark, args.out, config_upkeep.FAILED_CONFIG_BOOKS)
    return _get_exit_code(spark, args.out) if args.job.endswith("workbooks") else 0


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh a published employee summary with late-arriving entries."""
    report_tables.refresh_summary(
        _load_worklog(spark, args), args.out, args.since
    ).show()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table as entries or files arrive."""
    table = "inbox_files" if args.job == "inbox" else "time_entries"
    stream_df = streams.read_arrivals(spark, args.arrivals, table)
    if args.job in _PLAIN_STREAMS:
        start_query = partial(_PLAIN_STREAMS[args.job], stream_df)
    else:
        start_query = partial(
            _CONFIGURED_STREAMS[args.job], stream_df, _load_worklog(spark, args)
        )
    start_query(args.out, every=args.every).awaitTermination()


def _list_queries() -> int:
    """List the built-in queries."""
    for name, query in QUERIES.items():
        print(f"{name:28}{query.__doc__}")
    return 0


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show or save the result of a built-in query."""
    _save_or_show(QUERIES[args.name](spark, args.tables), args)


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    """List what a job has published, or show or save one of its tables."""
    store = Store(spark, args.store, args.version)
    if args.unused:
        print(*store.unused_folders(), sep="\n")
    elif args.table is None:
        paths = (
            f"{store.root}/{folder}"
            for folders in store.file_folders.values()
            for folder in folders
        )
        print(f"version {store.version}", *sorted(store), *paths, sep="\n")
    elif args.changes_since is not None:
        baseline_store = Store(spark, args.store, args.changes_since)
        _save_or_show(changed_rows(baseline_store, store, args.table), args)
    elif "revision" in store[args.table].columns and args.table in streams.RESULTS:
        _save_or_show(streams.RESULTS[args.table].read(store), args)
    else:
        _save_or_show(store[args.table], args)
