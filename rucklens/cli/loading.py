"""Subcommands for loading and maintaining a warehouse."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from rucklens import schemas
from rucklens.cli import options
from rucklens.cli.options import (
    command,
    feed_from_args,
    option,
    warehouse_from_args,
    warehouse_options,
)
from rucklens.plans import workflows
from rucklens.sources.inputs import read_parquet
from rucklens.streaming.ingest import EventIngest

_PLAYERS = option("--players", "the roster, as Parquet", required=True)
_MATCHES = option("--matches", "the match list, as Parquet", required=True)
_FRESH = option(
    "--fresh", "first drop the stored events of all matches", action="store_true"
)
_TOLERANCE = option(
    "--tolerance", "stop at a batch with more broken messages", type=int
)


@command(warehouse_options, _PLAYERS, _MATCHES)
def setup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create missing tables and overwrite both dimensions, preserving stored events."""
    warehouse = warehouse_from_args(spark, args)
    warehouse.setup(*_read_dimensions(spark, args))
    return warehouse.inventory()


@command(
    warehouse_options, _PLAYERS, _MATCHES, options.FEED_SOURCE, options.FEED_SETTINGS
)
def first_run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Set up, ingest the feed, export the charts and show the load checks."""
    warehouse = warehouse_from_args(spark, args)
    messages = feed_from_args(args).read(spark, streaming=True)
    checks = workflows.run_initial_load(
        warehouse, *_read_dimensions(spark, args), messages
    ).checks
    return checks.orderBy("section", "row_no")


@command(
    warehouse_options,
    option("dimension", "which table to replace", choices=["players", "matches"]),
    option("delivery", "the new rows, as Parquet"),
)
def refresh(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the player or match dimension with a new snapshot."""
    warehouse = warehouse_from_args(spark, args)
    if args.dimension == "players":
        warehouse.refresh_players(read_parquet(spark, args.delivery, schemas.PLAYER))
    else:
        warehouse.refresh_matches(read_parquet(spark, args.delivery, schemas.MATCH))


@command(
    warehouse_options,
    options.mutually_exclusive(
        option("--events", "typed events, as Parquet", metavar="PATH"),
        options.KAFKA,
        options.LINES,
        options.ARCHIVE,
    ),
    options.FEED_SETTINGS,
    option("--label", "a name for this load, so that running it again adds nothing"),
    _FRESH,
    _TOLERANCE,
)
def load(spark: SparkSession, args: Namespace) -> None:
    """Load an event log, or a backlog of feed messages, in one batch."""
    warehouse = warehouse_from_args(spark, args)
    load_options = {"fresh": args.fresh, "label": args.label}
    if args.events:
        warehouse.load_events(
            read_parquet(spark, args.events, schemas.EVENT), **load_options
        )
    else:
        warehouse.load_messages(
            feed_from_args(args).read(spark), tolerance=args.tolerance, **load_options
        )


@command(
    warehouse_options,
    options.FEED_SOURCE,
    options.FEED_SETTINGS,
    option(
        "--consumer",
        "whose feed position to use; give each feed its own",
        default="main",
    ),
    options.pace_options,
    _FRESH,
    _TOLERANCE,
)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream the feed into the event table, resuming from the last checkpoint."""
    job = EventIngest(warehouse_from_args(spark, args), args.tolerance, args.consumer)
    start = job.start_fresh if args.fresh else job.start
    start(
        feed_from_args(args).read(spark, streaming=True),
        options.stream_settings_from_args(args),
    ).awaitTermination()


@command(warehouse_options)
def consolidate(spark: SparkSession, args: Namespace) -> None:
    """Compact the event table, sorted by match, and list the superseded directories."""
    warehouse = warehouse_from_args(spark, args)
    warehouse.consolidate_events()
    for folder in warehouse.events.replaced_folders():
        print(folder)


def _read_dimensions(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    players = read_parquet(spark, args.players, schemas.PLAYER)
    return players, read_parquet(spark, args.matches, schemas.MATCH)


COMMANDS = (setup, first_run, refresh, load, ingest, consolidate)
