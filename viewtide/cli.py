"""Command-line interface. Run ``python -m viewtide <command>``, or ``spark-submit`` on ``__main__.py``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from viewtide.analytics import queries as analytics
from viewtide.features import queries as features
from viewtide.feeds import queries as feeds
from viewtide.models import queries as models
from viewtide.plans import queries as plans
from viewtide.plans.archive import archive_lost_videos
from viewtide.plans.backfill import import_legacy, merge_legacy, read_exports
from viewtide.plans.consolidation import consolidate_store
from viewtide.plans.landing import parse_landing, partition_feeds
from viewtide.plans.migration import migrate_database
from viewtide.plans.refresh import JOBS, JobFailedError, RawFiles, RefreshPipeline
from viewtide.session import build_session
from viewtide.sources.outputs import published, roll_back, write_table
from viewtide.sources.store import CatalogueKeyError, Store
from viewtide.sources.tables import Tables
from viewtide.sources.text_files import read_landing_lines
from viewtide.streaming import queries as streaming
from viewtide.streaming.job import read_stream
from viewtide.streaming.polls import PollIngest

log = logging.getLogger("viewtide")


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions that take a ``data_dir`` parameter, keyed by name."""
    return {
        name: function
        for module in (plans, feeds, features, analytics, streaming, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        arguments.command(build_session(arguments.master), arguments)
    except (JobFailedError, CatalogueKeyError):
        log.exception("stopped")
        return 1
    return 0


def _refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """set up the store, ingest the polls, merge the backfill, export the features and the corpus"""
    raw_files = RawFiles(
        arguments.landing, arguments.lexicon, arguments.videos, arguments.daily
    )
    RefreshPipeline(spark, arguments.input, arguments.output, raw_files).run(
        arguments.jobs
    )


def _parse_landing(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """add the new lines of the JSON Lines files in <landing>/<feed>/ to the response tables"""
    parse_landing(
        read_landing_lines(spark, arguments.landing), Tables(spark, arguments.output)
    )


def _import_csv(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """backfill a store from the two old CSV exports"""
    store = Store(spark, arguments.store).create_tables()
    videos, daily_stats = read_exports(
        spark, arguments.videos, arguments.daily, not arguments.split_daily
    )
    if arguments.merge:
        merge_legacy(store, videos, daily_stats)
    else:
        import_legacy(store, videos, daily_stats)


def _follow(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """ingest polls as their completion markers arrive"""
    landing = Tables(spark, arguments.input)
    store = Store(spark, arguments.store).create_tables(starting_from=landing)
    job = PollIngest(store, landing, arguments.progress, arguments.interval)
    job.start(
        read_stream(spark, "poll_markers", landing.path("poll_markers"))
    ).awaitTermination()


def _consolidate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """merge a store's small folders, sort its catalogue and put its history into buckets by video"""
    consolidate_store(Store(spark, arguments.store), arguments.buckets)


def _partition_feeds(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """copy flat response tables to a new folder, laid out by ranges of polls"""
    partition_feeds(Tables(spark, arguments.input), arguments.output)


def _migrate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """load the catalogue and the history of a SQLite file, or of a folder of them, into a store"""
    migrate_database(Store(spark, arguments.store), arguments.database)


def _archive(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """move the videos that have not been seen since a date, and their history, to the store's archive"""
    cutoff = (
        arguments.before
        if arguments.before.tzinfo
        else arguments.before.replace(tzinfo=UTC)
    )
    log.info(
        "archived %d videos", archive_lost_videos(Store(spark, arguments.store), cutoff)
    )


def _locate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """print the folder that holds the current version of an export"""
    print((roll_back if arguments.roll_back else published)(spark, arguments.export))


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """run a named query and write its result as Parquet to a new folder"""
    write_table(
        get_named_queries()[arguments.name](spark, arguments.input), arguments.output
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="viewtide", description="Trending-video analytics on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        return subparser

    refresh = add_command("refresh", _refresh, "output")
    refresh.add_argument("--input", metavar="PATH", help="a folder of input tables")
    refresh.add_argument(
        "--landing",
        metavar="PATH",
        help="raw JSON Lines, in place of the response tables",
    )
    refresh.add_argument(
        "--lexicon",
        metavar="PATH",
        help="the sentiment lexicon, in place of the input's",
    )
    refresh.add_argument(
        "--videos", metavar="PATH", help="the old CSV export of videos"
    )
    refresh.add_argument(
        "--daily", metavar="PATH", help="the old CSV export of daily counts"
    )
    refresh.add_argument(
        "--jobs", nargs="+", choices=JOBS, default=JOBS, help="run only these jobs"
    )
    add_command("parse-landing", _parse_landing, "landing", "output")
    import_csv = add_command("import-csv", _import_csv, "videos", "daily", "store")
    import_csv.add_argument(
        "--merge", action="store_true", help="skip what is stored instead of refusing"
    )
    import_csv.add_argument(
        "--split-daily", action="store_true", help="no daily cell has a line break"
    )
    follow = add_command("follow", _follow, "input", "store", "progress")
    follow.add_argument(
        "--interval", help="keep running and look this often, such as '5 minutes'"
    )
    consolidate = add_command("consolidate", _consolidate, "store")
    consolidate.add_argument(
        "--buckets", type=int, help="how many; a feature build reads each with one task"
    )
    add_command("partition-feeds", _partition_feeds, "input", "output")
    add_command("migrate", _migrate, "database", "store")
    archive = add_command("archive", _archive, "store")
    archive.add_argument(
        "--before",
        required=True,
        type=datetime.fromisoformat,
        help="an ISO date or time, in UTC",
    )
    locate = add_command("locate", _locate, "export")
    locate.add_argument(
        "--roll-back", action="store_true", help="first go back to the version before"
    )
    query = add_command("query", _query, "input", "output")
    query.add_argument(
        "name",
        choices=sorted(get_named_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    return parser
