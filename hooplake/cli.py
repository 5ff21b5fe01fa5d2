"""Run the box-score jobs from the command line."""

import argparse
import inspect
import logging
import time
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.catalog import all_queries
from hooplake.operators.compaction import TARGET_FILE_BYTES, compact
from hooplake.plans.bronze.pages import summarize_completeness
from hooplake.plans.daily.lake import Lake, refresh
from hooplake.plans.reports.players import career
from hooplake.plans.reports.season import build_season_report
from hooplake.plans.reports.teams import team_report
from hooplake.plans.silver.files import load_landed_files
from hooplake.plans.silver.history import LoadReport
from hooplake.session import build_session
from hooplake.sources.landing import FILE_NAME_SUBSTRINGS, LandingFolder
from hooplake.sources.paged_api import download, http_source, plan_downloads
from hooplake.streaming.control import drain_stream
from hooplake.streaming.ingest import ingest_files

log = logging.getLogger(__name__)

# Exit codes for runs that completed but need attention.
EXIT_LOAD_REJECTED = 3
EXIT_PAGES_MISSING = 4


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hooplake").setLevel(logging.INFO)
    return args.run(spark or build_session(), args) or 0


def _download(spark: SparkSession, args: argparse.Namespace) -> int:
    """Download the stats and players pages for the run date and append them to the request log."""
    run_date, _ = _resolve_run_time(args)
    request_log = Lake(spark, args.root).request_log
    last_run_no = (
        request_log.read([(run_date,)]).agg(F.zeroifnull(F.max("run_no"))).first()[0]
    )
    download_plan = plan_downloads(spark, args.feeds, args.seasons, run_date)
    source = http_source(args.base_url)
    download_options = {
        name: getattr(args, name)
        for name in ("calls_per_minute", "first_page", "patience")
    }
    pages_df = download(
        download_plan, source, **download_options, run_no=last_run_no + 1
    )
    request_log.append(pages_df)
    if (
        incomplete_count := summarize_completeness(pages_df)
        .filter("NOT is_complete")
        .count()
    ):
        log.warning(
            "%d downloads lack pages; their requests are in %s",
            incomplete_count,
            request_log.path,
        )
    return EXIT_PAGES_MISSING if incomplete_count else 0


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Land and load the pages downloaded for the run date, then update the season tables."""
    lake = Lake(spark, args.root)
    pages_df = (
        spark.read.parquet(args.request_log)
        if args.request_log
        else lake.request_log.read()
    )
    run_date, load_time = _resolve_run_time(args)
    return _get_exit_code(refresh(spark, args.root, run_date, pages_df, load_time))


def _load_files(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load and archive the files in a landing folder, and update the season tables."""
    lake = Lake(spark, args.root)
    landing = LandingFolder(spark, args.landing)
    reports = load_landed_files(
        landing, lake.history, *_resolve_run_time(args), args.zone, args.keep_extras
    )
    lake.publish_season_tables()
    for ignored_file in (
        landing.listing().filter("dataset = 'ignored'").toLocalIterator()
    ):
        log.warning(
            "passed over %r, whose name fits no dataset", ignored_file.file_path
        )
    return _get_exit_code(reports)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small files that loads write to the history table."""
    history = Lake(spark, args.root).history
    history.recover()
    log.info("compacted %d seasons", len(compact(history.widened(), args.target_bytes)))


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show a team's below-median players, roster and benchmarks, and the league report, from the stored tables."""
    lake = Lake(spark, args.root)
    sections = team_report(
        lake.player_stats, lake.team_stats, args.season, args.team
    )._asdict()
    sections |= build_season_report(spark, args.root, args.season, args.team)._asdict()
    if args.player:
        sections["career"] = career(lake.player_stats.read(), args.player)
    for name, section_df in sections.items():
        _output_result(section_df, name, args)


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream records from incoming files into a raw table, processing each file once."""
    raw_path = f"{args.root}/raw/{args.dataset}"
    while True:
        drain_stream(
            ingest_files(
                LandingFolder(spark, args.landing),
                args.dataset,
                raw_path,
                f"{raw_path}_progress",
            )
        )
        if args.once:
            break
        time.sleep(args.every)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query against a directory of input tables."""
    _output_result(all_queries()[args.name](spark, args.data), args.name, args)


def _resolve_run_time(args: argparse.Namespace) -> tuple[date, datetime | None]:
    """Return the run date and load timestamp: `--run-date` and None if given, else the current UTC date and time."""
    now = datetime.now(UTC)
    return (args.run_date, None) if args.run_date else (now.date(), now)


def _output_result(df: DataFrame, name: str, args: argparse.Namespace) -> None:
    if args.out:
        df.write.parquet(f"{args.out}/{name}")
    else:
        print(name)
        df.show(args.rows, truncate=False)


def _get_exit_code(reports: Sequence[LoadReport]) -> int:
    return 0 if all(report.accepted for report in reports) else EXIT_LOAD_REJECTED


def _build_parser() -> argparse.ArgumentParser:
    storage_parent, date_parent, output_parent = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    storage_parent.add_argument(
        "--root", required=True, help="folder that holds all stored layers"
    )
    date_parent.add_argument(
        "--run-date", type=date.fromisoformat, help="a day to run instead of today"
    )
    output_parent.add_argument(
        "--out", help="write Parquet below this folder instead of printing"
    )
    output_parent.add_argument("--rows", type=int, default=50, help="rows to print")

    parser = argparse.ArgumentParser(prog="hooplake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=parents,
            help=inspect.getdoc(handler),
            description=inspect.getdoc(handler),
        )
        subparser.set_defaults(run=handler)
        return subparser

    download_parser = add_command("download", _download, storage_parent, date_parent)
    download_parser.add_argument(
        "--base-url", required=True, help="address above the endpoints; may hold {feed}"
    )
    download_parser.add_argument("--feeds", nargs="+", default=["main"])
    download_parser.add_argument("--seasons", nargs="+", type=int, required=True)
    download_parser.add_argument("--calls-per-minute", type=int, default=60)
    download_parser.add_argument(
        "--first-page",
        type=int,
        default=1,
        help="the source's number for its first page",
    )
    download_parser.add_argument(
        "--patience",
        type=float,
        default=600,
        help="seconds to wait for a source that is down",
    )

    refresh_parser = add_command("refresh", _refresh, storage_parent, date_parent)
    refresh_parser.add_argument(
        "--request-log", help="a Parquet request log to use instead of the root's own"
    )

    load_parser = add_command("load-files", _load_files, storage_parent, date_parent)
    load_parser.add_argument("--landing", required=True)
    load_parser.add_argument(
        "--keep-extras",
        action="store_true",
        help="store and fingerprint undeclared fields too",
    )
    load_parser.add_argument(
        "--zone", default="UTC", help="time zone of the load stamp"
    )

    add_command("compact", _compact, storage_parent).add_argument(
        "--target-bytes", type=int, default=TARGET_FILE_BYTES
    )

    report_parser = add_command("report", _report, storage_parent, output_parent)
    report_parser.add_argument("--season", type=int, required=True)
    report_parser.add_argument("--team", required=True)
    report_parser.add_argument("--player", help="also show this player's career")

    watch_parser = add_command("watch", _watch, storage_parent)
    watch_parser.add_argument("--landing", required=True)
    watch_parser.add_argument(
        "--dataset", choices=list(FILE_NAME_SUBSTRINGS), default="stats"
    )
    watch_parser.add_argument(
        "--once", action="store_true", help="stop when all present files are read"
    )
    watch_parser.add_argument(
        "--every", type=float, default=60, help="seconds between looks at the folder"
    )

    query_parser = add_command("query", _query, output_parent)
    query_parser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("--data", required=True, help="folder of input tables")
    return parser
