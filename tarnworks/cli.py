"""Run a flow, a stream or a report. Tables are stored below the warehouse folder."""

import argparse
import importlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarnworks.films.dashboard import run_dashboard
from tarnworks.films.flow import run_film_chain, run_film_transform
from tarnworks.films.load import read_catalogue_tables, run_film_load
from tarnworks.lake.feeds import (
    FEEDS,
    SINGLE_FEED,
    TESTED_SOCIAL_FEEDS,
    build_feed_source,
    build_lake_sources,
)
from tarnworks.lake.hourly import load_new_files
from tarnworks.lake.load import load_lake
from tarnworks.operators.constants import constant_table
from tarnworks.operators.schema import union_with_label
from tarnworks.plans.chain import read_logged_events
from tarnworks.plans.flow import DataTestFailure, new_run_id
from tarnworks.sales.channels import CHANNELS
from tarnworks.sales.flow import (
    DEFAULT_EXPECTED_SALES,
    run_sales_chain,
    run_sales_transform,
)
from tarnworks.sales.hourly import Slicing, run_hourly_chain
from tarnworks.session import build_session
from tarnworks.sources.compaction import ROWS_PER_FILE, compact_partitions
from tarnworks.sources.files import Source, stream_source
from tarnworks.sources.namespace import Namespace
from tarnworks.sources.tables import table_schema
from tarnworks.streaming.events import start_downstream_triggers, start_event_filter
from tarnworks.streaming.feed_tests import start_feed_tests
from tarnworks.streaming.ingest import poll_lake
from tarnworks.streaming.run_status import start_run_status
from tarnworks.streaming.sales import start_sales_stream

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 40

OPTIONS = {
    "--source-root": {
        "required": True,
        "help": "the folder or URI that holds the input files",
    },
    "--lookup-root": {"help": "where the hand-kept lists are, if not in the lake"},
    "--run-id": {"help": "the id of a stopped run to resume (default: a new run)"},
    "--strict": {"action": "store_true", "help": "fail the run if a data test fails"},
    "--expected-sales": {
        "type": int,
        "default": DEFAULT_EXPECTED_SALES,
        "help": "the row count that the united sales are tested against",
    },
    "--source": {
        "required": True,
        "choices": list(FEEDS),
        "help": "the lake source to load",
    },
    "--feed": {"default": SINGLE_FEED, "help": "the feed, if the source has several"},
    "--run-number": {
        "required": True,
        "type": int,
        "help": "the number to mark loaded rows with",
    },
    "--interval": {
        "help": "keep running, for example every '1 minute' (default: catch up)"
    },
    "--pause": {
        "type": float,
        "help": "keep running, with so many seconds between passes",
    },
    "--time-column": {
        "default": "timestamp",
        "help": "the column that sales are sliced by",
    },
    "--granularity": {
        "default": "day",
        "help": "the period that one slice of sales holds",
    },
    "--table": {"required": True, "help": "a raw table of the hourly load"},
    "--rows-per-file": {
        "type": int,
        "default": ROWS_PER_FILE,
        "help": "the limit for one file",
    },
    "--tables": {
        "required": True,
        "help": "the folder that holds NAME.parquet for each input",
    },
    "job": {
        "help": "the job below the package, such as sales.reports.store_sales_ranking"
    },
}
FLOW_OPTIONS = ("--run-id", "--strict")
PARTITION_OPTIONS = ("--time-column", "--granularity")
STREAM_OPTIONS = ("--source-root", "--interval")


class Call:
    """The Spark session and parsed arguments for a CLI command."""

    def __init__(self, spark: SparkSession, arguments: argparse.Namespace) -> None:
        self.spark = spark
        self.arguments = arguments

    def namespace(self, flow: str) -> Namespace:
        """Return the flow's namespace in the warehouse."""
        name = f"{self.arguments.prefix}_{flow}"
        return Namespace(self.spark, name, f"{self.arguments.warehouse}/{name}")

    def run_id(self) -> str:
        """Return the id of the run to resume, or generate a new one."""
        run_id = self.arguments.run_id or new_run_id()
        log.info("after a stop, resume with --run-id %s", run_id)
        return run_id

    def chosen_feed(self) -> Source:
        """Return the feed selected by --source and --feed."""
        source = self.arguments.source
        feed = self.arguments.feed
        if feed not in FEEDS[source]:
            raise LookupError(
                f"--feed must be one of {', '.join(FEEDS[source])} for {source}"
            )
        return build_feed_source(self.arguments.source_root, source, feed)

    def feed_stream(self, source: str, feed: str = SINGLE_FEED) -> DataFrame:
        """Read a lake feed under the source root as a streaming DataFrame."""
        return stream_source(
            self.spark, build_feed_source(self.arguments.source_root, source, feed)
        )

    def event_stream(self) -> DataFrame:
        """Stream run events from the Parquet files in the source root."""
        schema = table_schema("run_events")
        source = Source("run_events", self.arguments.source_root, "*.parquet", schema)
        return stream_source(self.spark, source)


Command = Callable[[Call, argparse.Namespace], DataFrame | StreamingQuery]
COMMANDS: dict[Command, Sequence[str]] = {}


def command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand with the given options.

    The subcommand is named after the function and uses its docstring as the help text.
    """

    def register(handler: Command) -> Command:
        COMMANDS[handler] = options
        return handler

    return register


@command("--source-root", *FLOW_OPTIONS)
def film_load(ctx: Call, args: argparse.Namespace) -> DataFrame:
    """Load and test films.csv, genres.csv and languages.csv."""
    target = ctx.namespace("film_load")
    return run_film_load(
        args.source_root, target, ctx.run_id(), args.strict
    ).test_results()


@command(*FLOW_OPTIONS)
def film_transform(ctx: Call, args: argparse.Namespace) -> DataFrame:
    """Build and test the film tables from the loaded ones."""
    raw = ctx.namespace("film_load")
    target = ctx.namespace("film_transform")
    return run_film_transform(raw, target, ctx.run_id(), args.strict).test_results()


@command("--run-id")
def film_dashboard(ctx: Call, _args: argparse.Namespace) -> DataFrame:
    """Store the figures of the film dashboard."""
    catalogue = read_catalogue_tables(ctx.namespace("film_load"))
    return run_dashboard(
        catalogue, ctx.namespace("film_transform"), ctx.run_id()
    ).components()


@command("--source-root", *FLOW_OPTIONS)
def film_chain(ctx: Call, args: argparse.Namespace) -> DataFrame:
    """Run film-load, film-transform and film-dashboard, each after the success of the last."""
    raw = ctx.namespace("film_load")
    target = ctx.namespace("film_transform")
    run_film_chain(args.source_root, raw, target, ctx.run_id(), args.strict)
    return (
        read_logged_events(raw)
        .select("timestamp", "type", "event")
        .orderBy(F.desc("timestamp"))
    )


@command("--source-root", "--lookup-root", *FLOW_OPTIONS)
def lake_load(ctx: Call, args: argparse.Namespace) -> DataFrame:
    """Load every feed, upload and lookup file of the lake."""
    sources = build_lake_sources(args.source_root, args.lookup_root)
    return load_lake(sources, ctx.namespace("lake_load"), ctx.run_id(), args.strict)


@command(*FLOW_OPTIONS, "--expected-sales")
def sales_transform(ctx: Call, args: argparse.Namespace) -> DataFrame:
    """Clean, unite and test the loaded sales."""
    raw = ctx.namespace("lake_load")
    target = ctx.namespace("sales_transform")
    run = run_sales_transform(
        raw, target, ctx.run_id(), args.strict, args.expected_sales
    )
    return run.test_results()


@command("--source-root", *FLOW_OPTIONS, "--expected-sales")
def sales_chain(ctx: Call, args: argparse.Namespace) -> DataFrame:
    """Load the three sales feeds and, if that succeeds, run sales-transform."""
    raw = ctx.namespace("lake_load")
    target = ctx.namespace("sales_transform")
    run_id = ctx.run_id()
    run_sales_chain(
        args.source_root, raw, target, run_id, args.strict, args.expected_sales
    )
    return (
        read_logged_events(raw)
        .select("timestamp", "type", "event")
        .orderBy(F.desc("timestamp"))
    )


@command("--source-root", "--source", "--feed", "--run-number")
def hourly_load(ctx: Call, args: argparse.Namespace) -> DataFrame:
    """Append the files of one feed that no earlier run loaded."""
    metrics = load_new_files(
        ctx.chosen_feed(), ctx.namespace("hourly_load"), args.run_number
    )
    return constant_table(ctx.spark, [(metrics["row_count"],)], "row_count bigint")


@command(
    "--source-root",
    "--lookup-root",
    "--run-number",
    "--expected-sales",
    *PARTITION_OPTIONS,
    "--strict",
)
def hourly_chain(ctx: Call, args: argparse.Namespace) -> DataFrame:
    """Load what is new in the whole lake, then bring the cleaned and united sales up to date."""
    return run_hourly_chain(
        build_lake_sources(args.source_root, args.lookup_root),
        ctx.namespace("hourly_load"),
        ctx.namespace("hourly_sales"),
        args.run_number,
        Slicing(args.time_column, args.granularity),
        args.expected_sales,
        args.strict,
    )


@command("--table", "--rows-per-file")
def hourly_compact(ctx: Call, args: argparse.Namespace) -> DataFrame:
    """Merge the small files that hourly loads have left in a raw table."""
    return compact_partitions(
        ctx.namespace("hourly_load"), args.table, args.rows_per_file
    )


@command("--source-root", "--pause", "--source", "--feed")
def stream_ingest(ctx: Call, args: argparse.Namespace) -> DataFrame:
    """Ingest a feed with lineage as its files appear."""
    feed = ctx.chosen_feed()
    target = ctx.namespace("streams")
    poll_lake(feed, target, args.pause)
    return target.table(feed.table)


@command(*STREAM_OPTIONS)
def stream_sales(ctx: Call, args: argparse.Namespace) -> StreamingQuery:
    """Clean and unite the sales feeds, and keep daily totals."""
    raw_streams = {channel: ctx.feed_stream(f"sales_{channel}") for channel in CHANNELS}
    return start_sales_stream(raw_streams, ctx.namespace("streams"), args.interval)


@command(*STREAM_OPTIONS)
def stream_tests(ctx: Call, args: argparse.Namespace) -> StreamingQuery:
    """Keep running results of the social feeds' tests."""
    feeds = {
        feed: ctx.feed_stream("social_posts", feed) for feed in TESTED_SOCIAL_FEEDS
    }
    return start_feed_tests(
        union_with_label(feeds, "feed"), ctx.namespace("streams"), args.interval
    )


@command(*STREAM_OPTIONS)
def stream_filter(ctx: Call, args: argparse.Namespace) -> StreamingQuery:
    """Pass on the events that end a run of the sales flow."""
    target = ctx.namespace("streams")
    return start_event_filter(ctx.event_stream(), target, interval=args.interval)


@command(*STREAM_OPTIONS)
def stream_triggers(ctx: Call, args: argparse.Namespace) -> StreamingQuery:
    """Turn run events into requests for downstream runs."""
    target = ctx.namespace("streams")
    return start_downstream_triggers(ctx.event_stream(), target, interval=args.interval)


@command(*STREAM_OPTIONS)
def stream_status(ctx: Call, args: argparse.Namespace) -> StreamingQuery:
    """Class each finished run against its flow's last status."""
    return start_run_status(ctx.event_stream(), ctx.namespace("streams"), args.interval)


@command("job", "--tables")
def report(ctx: Call, args: argparse.Namespace) -> DataFrame:
    """Run any job on a folder of Parquet tables, and store its result under the job's name."""
    module_name, _, job_name = f"tarnworks.{args.job}".rpartition(".")
    try:
        job = getattr(importlib.import_module(module_name), job_name)
    except (ModuleNotFoundError, AttributeError) as error:
        raise LookupError(f"there is no job {args.job}") from error
    target = ctx.namespace("reports")
    target.replace(job_name, job(ctx.spark, args.tables))
    return target.table(job_name)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tarnworks").setLevel(logging.INFO)
    settings = {"spark.sql.warehouse.dir": args.warehouse}
    spark = SparkSession.getActiveSession() or build_session(settings=settings)
    try:
        result = args.command(Call(spark, args), args)
    except (DataTestFailure, FileNotFoundError, LookupError) as error:
        raise SystemExit(f"error: {error}") from error
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=100)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tarnworks", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="the folder or URI for stored tables"
    )
    parser.add_argument(
        "--prefix", default="tarn", help="the start of every database name"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        help_text = handler.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser
