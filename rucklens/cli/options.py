"""Helpers for declaring subcommands, and shared CLI options."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rucklens.functions.teams import TEAM_NAMES
from rucklens.sources.feed import ArchiveFeed, Feed, KafkaFeed, TextFeed
from rucklens.sources.warehouse import Warehouse
from rucklens.streaming.job import Pace

Handler = Callable[[SparkSession, Namespace], DataFrame | None]
Option = Callable[[ArgumentParser], object]


@dataclass(frozen=True)
class Command:
    """A subcommand. The handler's docstring is its help text."""

    name: str
    options: Sequence[Option]
    handler: Handler


def command(*options: Option) -> Callable[[Handler], Command]:
    """Return a decorator that wraps a handler in a subcommand named after it."""
    return lambda handler: Command(handler.__name__.replace("_", "-"), options, handler)


def option(name: str, help_text: str, **kwargs: object) -> Option:
    """Declare a CLI argument. ``kwargs`` are passed to ``add_argument``."""
    return lambda parser: parser.add_argument(name, help=help_text, **kwargs)


def mutually_exclusive(*choices: Option) -> Option:
    """Declare an option group that requires exactly one of ``choices``."""

    def add_group(parser: ArgumentParser) -> None:
        group = parser.add_mutually_exclusive_group(required=True)
        for choice in choices:
            choice(group)

    return add_group


def warehouse_options(parser: ArgumentParser) -> None:
    """Add the arguments used by :func:`warehouse_from_args`."""
    parser.add_argument("warehouse", help="the warehouse's folder")
    parser.add_argument(
        "--database", help="also enter changed tables in this catalog database"
    )
    parser.add_argument(
        "--team-names",
        type=_team_names,
        default=TEAM_NAMES,
        metavar="FILE",
        help='a JSON object of club names, such as {"7": "Harbour RFC"}',
    )


def warehouse_from_args(spark: SparkSession, args: Namespace) -> Warehouse:
    """Return the warehouse specified by the CLI arguments."""
    return Warehouse(
        spark, args.warehouse, database=args.database, team_names=args.team_names
    )


def require_existing_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    """Like :func:`warehouse_from_args`, but a mistyped path raises instead of giving empty results."""
    warehouse = warehouse_from_args(spark, args)
    if not warehouse.events.exists():
        raise FileNotFoundError(
            f"there is no warehouse in {args.warehouse}; run setup first"
        )
    return warehouse


KAFKA = option("--kafka", "a Kafka topic", nargs=2, metavar=("SERVERS", "TOPIC"))
LINES = option("--lines", "text files with a message per line", metavar="FOLDER")
ARCHIVE = option(
    "--archive", "messages with their offsets, as Parquet", metavar="FOLDER"
)
FEED_SOURCE = mutually_exclusive(KAFKA, LINES, ARCHIVE)
FEED_SETTINGS = option(
    "--feed-option",
    "a setting of the feed's connector, such as maxOffsetsPerTrigger; repeatable",
    nargs=2,
    metavar=("NAME", "VALUE"),
    action="append",
    default=[],
)


def feed_from_args(args: Namespace) -> Feed:
    """Return the feed specified by the CLI arguments."""
    settings = dict(args.feed_option)
    if args.kafka:
        return KafkaFeed(*args.kafka, settings)
    return (
        TextFeed(args.lines, settings)
        if args.lines
        else ArchiveFeed(args.archive, settings)
    )


def pace_options(parser: ArgumentParser) -> None:
    """Add the arguments used by :func:`stream_settings_from_args`."""
    parser.add_argument(
        "--every",
        type=lambda seconds: timedelta(seconds=float(seconds)),
        metavar="SECONDS",
        help="keep running with a batch this often; by default, stop once caught up",
    )
    parser.add_argument(
        "--max-loads",
        type=int,
        default=Pace.max_loads,
        help="merge recent loads if there are more",
    )
    parser.add_argument(
        "--max-partitions", type=int, help="limit the job's shuffle partitions"
    )


def stream_settings_from_args(args: Namespace) -> Pace:
    """Build the streaming job configuration from the CLI arguments."""
    return Pace(args.every, args.max_loads, args.max_partitions)


def _team_names(path: str) -> dict[int, str]:
    names = json.loads(Path(path).read_text(encoding="utf-8"))
    return {int(team_id): name for team_id, name in names.items()}
