"""Run the fire-dispatch jobs and queries from the command line."""

from __future__ import annotations

import inspect
import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from sirenlake import catalog
from sirenlake.cities import LA, NYC, City, Equals
from sirenlake.plans import fetch, la, merges, nyc, repair, reporting, upkeep
from sirenlake.plans.options import LoadOptions
from sirenlake.schemas import (
    AREAS,
    LA_INCIDENTS,
    LA_RAW,
    NYC_RAW,
    failed_pages_table,
    rejects_table,
    unreadable_files_table,
)
from sirenlake.session import build_session
from sirenlake.sources import files
from sirenlake.sources.archive import Archive, open_archive
from sirenlake.sources.feed import FeedError, HttpFeed, page_range, read_recorded_pages
from sirenlake.sources.large_file import CorruptArchiveError, split_archive_file
from sirenlake.sources.report import REPORT
from sirenlake.sources.saved_reports import chart_report_files
from sirenlake.sources.store import Store
from sirenlake.streaming import bursts, corrections, ingest, summaries
from sirenlake.streaming.runner import TriggerOptions

_CITY_NAMES = ("nyc", "la")
_NYC_MERGES = {
    "incidents": nyc.append_delivery,
    "versions": merges.merge_versions,
    "daily": merges.merge_daily_summary,
}
_SINGLE_INPUT_STREAMS = {
    "la-means": summaries.start_la_period_means,
    "la-distinct": ingest.start_distinct_records,
    "nyc-windows": summaries.start_dated_windows,
    "nyc-corrected": corrections.start_corrected_summary,
    "nyc-bursts": bursts.start_alarm_box_bursts,
    "nyc-archive": ingest.start_archive_ingest,
}


def _run(spark: SparkSession, args: Namespace) -> None:
    """Fetch, archive, load and report on one or both cities."""
    pages_by_city = {}
    for name in args.city or _CITY_NAMES:
        city = _resolve_city(name, args)
        url = getattr(args, f"{name}_url")
        if url:
            feed = HttpFeed(url, city.feed_filter)
            pages_by_city[city] = feed.fetch(
                page_range(spark, args.first_page, args.last_page or feed.page_count())
            )
        elif args.data_dir:
            pages_by_city[city] = read_recorded_pages(spark, args.data_dir, city)
        else:
            raise SystemExit(
                f"no feed for {name}: give --{name}-url or --data-dir, or choose a --city"
            )
    reporting.run_cities(
        Store(spark, args.out), pages_by_city, _build_load_options(args)
    )
    _report_skipped_input(spark, args, pages_by_city, fetched=True)
    _report(spark, args)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Download an entire feed into an archive; rerun to resume."""
    city = _resolve_city(args.city, args)
    feed = HttpFeed(args.url, city.feed_filter, connections=args.connections)
    fetch.backfill(feed, Archive(spark, city, args.archive))


def _refresh_nyc(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the NYC tables and the report from an archive."""
    nyc.refresh_nyc(
        spark,
        _require_existing_path(spark, args.archive),
        args.out,
        _resolve_city("nyc", args),
    )
    _report_skipped_input(spark, args, [NYC])
    _report(spark, args)


def _append_la(spark: SparkSession, args: Namespace) -> None:
    """Append an archive to the LA table and its mean response times to the report."""
    la.append_la(
        spark,
        _require_existing_path(spark, args.archive),
        args.out,
        _build_load_options(args),
    )
    _report_skipped_input(spark, args, [LA])
    _report(spark, args)


def _merge_nyc(spark: SparkSession, args: Namespace) -> None:
    """Merge new raw NYC records from a Parquet delivery into a stored table."""
    raw_df = spark.read.schema(NYC_RAW.ddl).parquet(args.delivery)
    _NYC_MERGES[args.table](Store(spark, args.out), raw_df)


def _merge_la(spark: SparkSession, args: Namespace) -> None:
    """Append new batches of raw LA records from a Parquet delivery."""
    with Store(spark, args.out).transaction() as transaction:
        la.append_new_batches(
            transaction, spark.read.schema(LA_RAW.ddl).parquet(args.delivery)
        )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact an archive into evenly sized files in another folder."""
    upkeep.compact(*_open_source_and_target(spark, args), args.records_per_file)


def _split(spark: SparkSession, args: Namespace) -> None:
    """Split a single-file JSON archive of any size into a folder of small files."""
    _, target = _open_source_and_target(spark, args)
    split_archive_file(args.archive, target)


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Merge stored NYC areas whose names are spelling variants, and remove orphaned and duplicate links."""
    with Store(spark, args.out).transaction() as transaction:
        repair.repair_star(transaction)


def _pack(spark: SparkSession, args: Namespace) -> None:
    """Pack an archive's files into one Parquet table so that loads avoid listing them."""
    if not args.to.endswith(".parquet"):
        raise SystemExit("the name of a packed archive must end in .parquet")
    source, _ = _open_source_and_target(spark, args)
    source.files().write.parquet(args.to)


def _salvage(spark: SparkSession, args: Namespace) -> None:
    """Recover complete records from truncated archive files into another folder."""
    print(
        f"recovered {upkeep.salvage(*_open_source_and_target(spark, args)).count()} records"
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a stored table as files arrive in a folder."""
    store = Store(spark, args.out)
    trigger = TriggerOptions(args.every, args.max_bytes_per_batch)
    if args.job == "comparison":
        query = summaries.start_city_comparison(
            args.inbox, _get_required_option(args, "la_inbox"), store, trigger
        )
    elif args.job == "nyc-areas":
        areas_df = Store(spark, _get_required_option(args, "areas_from")).read(AREAS)
        query = summaries.start_area_counts(args.inbox, areas_df, store, trigger)
    else:
        query = _SINGLE_INPUT_STREAMS[args.job](args.inbox, store, trigger)
    query.awaitTermination()


def _report(spark: SparkSession, args: Namespace) -> None:
    """Print the current report."""
    path = Store(spark, args.out).snapshot().document(REPORT)
    if path is None:
        raise SystemExit(f"{args.out} holds no report")
    print(files.read_text(spark, path), end="")


def _charts(spark: SparkSession, args: Namespace) -> None:
    """Print the labels and values of the report's charts as JSON lines."""
    snapshot = Store(spark, args.out).snapshot()
    charts_df = reporting.report_charts(
        nyc.read_stored_star(snapshot), snapshot.read(LA_INCIDENTS)
    )
    for chart in charts_df.orderBy("chart").collect():
        print(json.dumps(chart.asDict(), ensure_ascii=False))


def _saved_charts(spark: SparkSession, args: Namespace) -> None:
    """Extract chart points from saved text reports: a file, a folder of files, or a job's output folder."""
    _show_or_save(
        chart_report_files(
            spark,
            *(_require_existing_path(spark, path) for path in args.reports),
            out_dir=args.out,
        ),
        args,
    )


def _status(spark: SparkSession, args: Namespace) -> None:
    """Print a store's version, table and report locations, and stale paths as JSON."""
    snapshot = Store(spark, args.out).snapshot()
    status = {
        "version": snapshot.version,
        "tables": snapshot.tables(),
        "report": snapshot.document(REPORT),
        "stale": snapshot.stale_paths(),
    }
    print(json.dumps(status, indent=2))


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a query over a folder of input tables."""
    _show_or_save(catalog.discover_queries()[args.name](spark, args.data_dir), args)


def _table(spark: SparkSession, args: Namespace) -> None:
    """Show or export the current rows of a stored table."""
    snapshot = Store(spark, args.out).snapshot()
    if args.name not in snapshot.tables():
        raise SystemExit(
            f"{args.out} holds no table {args.name}; see the command 'status'"
        )
    _show_or_save(snapshot.read(catalog.tables()[args.name]), args)


def _show_or_save(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.rows, truncate=60)


def _report_skipped_input(
    spark: SparkSession, args: Namespace, cities: Iterable[City], fetched: bool = False
) -> None:
    """Print counts of quarantined input to stderr, since jobs skip bad input instead of failing."""
    snapshot = Store(spark, args.out).snapshot()
    table_factories = [
        *([failed_pages_table] if fetched else []),
        unreadable_files_table,
        rejects_table,
    ]
    for table in (factory(city) for city in cities for factory in table_factories):
        if count := snapshot.last_appended(table).count():
            print(f"set aside {count} in {table.name}", file=sys.stderr)


def _resolve_city(name: str, args: Namespace) -> City:
    return (
        LA
        if name == "la"
        else replace(NYC, feed_filter=Equals(NYC.feed_filter.field, args.category))
    )


def _build_load_options(args: Namespace) -> LoadOptions:
    return LoadOptions(args.wrap_midnight, args.only_new_files)


def _open_source_and_target(
    spark: SparkSession, args: Namespace
) -> tuple[Archive, Archive]:
    city = LA if args.city == "la" else NYC
    return open_archive(
        spark, city, _require_existing_path(spark, args.archive)
    ), Archive(spark, city, args.to)


def _require_existing_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or exit if it does not exist.

    The library treats a missing archive as empty, but on the command line it is more likely a typo.
    """
    if not files.exists(spark, path):
        raise SystemExit(f"{path} does not exist")
    return path


def _get_required_option(args: Namespace, option: str) -> str:
    if getattr(args, option) is None:
        raise SystemExit(f"{args.job} needs --{option.replace('_', '-')}")
    return getattr(args, option)


_SHARED_ARGUMENTS = {
    "city": {"choices": _CITY_NAMES},
    "--out": {"required": True, "help": "folder of the stored tables and the report"},
    "--archive": {
        "required": True,
        "help": "a JSON file, a folder of them, or a packed .parquet archive",
    },
    "--to": {"required": True, "help": "folder for the new archive"},
    "--delivery": {"required": True, "help": "Parquet file or folder of raw records"},
    "--save": {"help": "write the rows to this Parquet folder instead of showing them"},
    "--rows": {"type": int, "default": 50, "help": "how many rows to show"},
    "--category": {
        "default": NYC.feed_filter.value,
        "help": "NYC classification group (default: %(default)s)",
    },
    "--wrap-midnight": {
        "action": "store_true",
        "help": "store LA responses across midnight as positive",
    },
    "--only-new-files": {
        "action": "store_true",
        "help": "skip the LA files that earlier runs loaded",
    },
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="sirenlake", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the queries.")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None], *shared_args: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        subparser.set_defaults(handler=handler)
        for argument in shared_args:
            subparser.add_argument(argument, **_SHARED_ARGUMENTS[argument])
        return subparser

    run_parser = add_command(
        "run", _run, "--out", "--category", "--wrap-midnight", "--only-new-files"
    )
    run_parser.add_argument(
        "--city", choices=_CITY_NAMES, action="append", help="default: both"
    )
    run_parser.add_argument("--nyc-url", help="NYC's JSON endpoint")
    run_parser.add_argument("--la-url", help="LA's JSON endpoint")
    run_parser.add_argument("--first-page", type=int, default=1)
    run_parser.add_argument(
        "--last-page", type=int, help="default: the last that the feed has"
    )
    run_parser.add_argument(
        "--data-dir",
        help="take the recorded feed_pages of this folder instead of an endpoint",
    )

    backfill_parser = add_command(
        "backfill", _backfill, "city", "--archive", "--category"
    )
    backfill_parser.add_argument(
        "--url", required=True, help="the city's JSON endpoint"
    )
    backfill_parser.add_argument(
        "--connections", type=int, default=HttpFeed.connections
    )

    add_command("refresh-nyc", _refresh_nyc, "--archive", "--out", "--category")
    add_command(
        "append-la",
        _append_la,
        "--archive",
        "--out",
        "--wrap-midnight",
        "--only-new-files",
    )
    add_command("merge-nyc", _merge_nyc, "--delivery", "--out").add_argument(
        "table", choices=_NYC_MERGES
    )
    add_command("merge-la", _merge_la, "--delivery", "--out")
    add_command("repair-nyc", _repair, "--out")

    compact_parser = add_command("compact", _compact, "city", "--archive", "--to")
    compact_parser.add_argument(
        "--records-per-file", type=int, default=upkeep.RECORDS_PER_FILE
    )
    add_command("split", _split, "city", "--archive", "--to")
    add_command("pack", _pack, "city", "--archive", "--to")
    add_command("salvage", _salvage, "city", "--archive", "--to")

    stream_parser = add_command("stream", _stream, "--out")
    stream_parser.add_argument(
        "job", choices=[*_SINGLE_INPUT_STREAMS, "nyc-areas", "comparison"]
    )
    stream_parser.add_argument(
        "--inbox", required=True, help="folder to watch; for the comparison, NYC's"
    )
    stream_parser.add_argument("--la-inbox", help="for the comparison: LA's folder")
    stream_parser.add_argument(
        "--areas-from", help="for nyc-areas: the store that holds the area table"
    )
    stream_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; default: catch up and stop",
    )
    stream_parser.add_argument("--max-bytes-per-batch", type=int)

    add_command("report", _report, "--out")
    add_command("charts", _charts, "--out")
    saved_charts_parser = add_command("saved-charts", _saved_charts, "--save", "--rows")
    saved_charts_parser.add_argument("reports", nargs="+")
    saved_charts_parser.add_argument("--out", help="store for the malformed lines")
    add_command("status", _status, "--out")
    add_command("table", _table, "--out", "--save", "--rows").add_argument("name")

    query_parser = add_command("query", _query, "--save", "--rows")
    query_parser.add_argument(
        "name",
        choices=catalog.discover_queries(),
        metavar="name",
        help="see the command 'list'",
    )
    query_parser.add_argument(
        "--data-dir", required=True, help="folder of the input tables"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in catalog.discover_queries().items():
            print(f"{name:32}{catalog.get_query_summary(query)}")
        return
    try:
        args.handler(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
    except (
        FeedError,
        CorruptArchiveError,
        FileExistsError,
        FileNotFoundError,
    ) as error:
        raise SystemExit(str(error)) from error
