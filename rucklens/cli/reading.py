"""Subcommands that derive results from match events."""

import inspect
from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from rucklens.cli import options
from rucklens.cli.options import (
    command,
    require_existing_warehouse,
    feed_from_args,
    option,
    warehouse_options,
)
from rucklens.operators import wire
from rucklens.plans import workflows
from rucklens.plans.catalog import QUERIES
from rucklens.streaming import marts
from rucklens.streaming.possessions import LivePossessions
from rucklens.streaming.sessions import LiveFeedSessions
from rucklens.toolkit.combine import union_labelled

_JOBS_WITH_ROSTER = {
    "player-metrics": marts.LivePlayerMetrics,
    "merged-metrics": marts.MartMerge,
    "zone-activity": marts.LiveZoneActivity,
    "leaderboards": marts.LiveLeaderboards,
}
_OTHER_JOBS = {"possessions": LivePossessions, "sessions": LiveFeedSessions}


@command(warehouse_options)
def verify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the event count, the gain-line top ten and the zone totals."""
    return workflows.verify_load(require_existing_warehouse(spark, args))


@command(
    warehouse_options,
    option("folder", "where each chart gets a table of its name"),
    option(
        "--team", "a team name to filter by; repeatable", action="append", default=[]
    ),
)
def dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the data for the four player charts."""
    charts = workflows.refresh_dashboard(
        require_existing_warehouse(spark, args), args.folder, args.team
    )
    return union_labelled("chart", charts)


@command(warehouse_options, option("text", "one query in Spark SQL"))
def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a single read-only query against the tables and marts."""
    return require_existing_warehouse(spark, args).sql(args.text)


@command(
    warehouse_options,
    options.mutually_exclusive(options.KAFKA, options.LINES),
    options.FEED_SETTINGS,
    option("--match", "only this match; repeatable", type=int, action="append"),
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish stored events to a feed for a replay or backfill."""
    events = require_existing_warehouse(spark, args).scan_events(args.match)
    feed_from_args(args).publish(wire.encode_events(events))


@command(
    warehouse_options,
    option("job", "what to keep current", choices=[*_JOBS_WITH_ROSTER, *_OTHER_JOBS]),
    options.FEED_SOURCE,
    options.FEED_SETTINGS,
    options.pace_options,
)
def follow(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job that updates its result from the event feed."""
    job_dir = f"{args.warehouse}/live/{args.job}"
    if args.job in _JOBS_WITH_ROSTER:
        warehouse = require_existing_warehouse(spark, args)
        job = _JOBS_WITH_ROSTER[args.job](
            warehouse.players.read(), job_dir, warehouse.team_names
        )
    else:
        job = _OTHER_JOBS[args.job](spark, job_dir)
    events = wire.decode_events(feed_from_args(args).read(spark, streaming=True))
    job.drain(events, options.stream_settings_from_args(args))
    return job.result()


def _add_query_name_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of those below"
    )
    parser.epilog = "\n".join(
        f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}"
        for name, query_fn in QUERIES.items()
    )


@command(
    _add_query_name_argument,
    option("inputs", "the folder with match_events.parquet and the other tables"),
)
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query against a directory of input tables."""
    return QUERIES[args.name](spark, args.inputs)


COMMANDS = (verify, dashboard, sql, publish, follow, query)
