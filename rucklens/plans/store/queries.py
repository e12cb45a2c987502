"""Queries that load, refresh and read the warehouse.

Each query writes to a new warehouse in the session's shared checkpoint directory and reads the
result back, so it serves as a safe dry run of the job on real inputs.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rucklens.functions.clock import DAY, floor_datetime
from rucklens.operators import wire
from rucklens.operators.timeseries import get_max_timestamp
from rucklens.plans import workflows
from rucklens.sources import analyst
from rucklens.sources.feed import TextFeed
from rucklens.sources.inputs import MESSAGES, Inputs
from rucklens.sources.warehouse import Warehouse
from rucklens.streaming.ingest import EventIngest
from rucklens.streaming.replay import Inbox, split_into_batches
from rucklens.toolkit.scratch import new_scratch_path

CARRIES_BY_POSITION_GROUP_SQL = """
    SELECT team_name,
           position_group,
           count(DISTINCT player_id) AS players,
           count(DISTINCT match_id) AS matches,
           sum(carry_attempts) AS carry_attempts,
           sum(gain_line_wins) AS gain_line_wins
    FROM v_player_match_metrics
    GROUP BY team_name, position_group
"""


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run setup, load the events and rerun setup, then return row counts per table and view."""
    inputs = Inputs(spark, data_dir)
    root = new_scratch_path(spark, "warehouse")
    warehouse = Warehouse(spark, root, database=f"rucklens_{uuid.uuid4().hex}")
    warehouse.setup(inputs.players, inputs.matches)
    warehouse.load_events(inputs.events)
    warehouse.setup(inputs.players, inputs.matches)
    return warehouse.inventory()


def roster_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the roster twice with the same snapshot and return the stored table."""
    snapshot = Inputs(spark, data_dir).players
    warehouse = _create_scratch_warehouse(spark)
    warehouse.refresh_players(snapshot)
    warehouse.refresh_players(snapshot)
    return warehouse.players.read()


def match_list_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the match list twice with the same snapshot and return the stored table."""
    snapshot = Inputs(spark, data_dir).matches
    warehouse = _create_scratch_warehouse(spark)
    warehouse.refresh_matches(snapshot)
    warehouse.refresh_matches(snapshot)
    return warehouse.matches.read()


def event_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full feed into the event table and return the table."""
    ingest = EventIngest(_create_scratch_warehouse(spark))
    ingest.drain(Inputs(spark, data_dir).stream(MESSAGES))
    return ingest.result()


def event_stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop and resume ingestion, then return the event table with feed positions.

    Half of the feed arrives while the job is stopped. The final restart finds no new messages.
    """
    messages = Inputs(spark, data_dir).messages
    root = new_scratch_path(spark, "warehouse")
    inbox = Inbox(spark, messages.schema)

    def run_ingest() -> DataFrame:
        ingest = EventIngest(Warehouse(spark, root, feed_positions=True))
        ingest.drain(inbox.stream())
        return ingest.result()

    for batch in split_into_batches(messages, F.col("message_offset"), 2):
        inbox.deliver(batch)
        run_ingest()
    return run_ingest()


def event_load_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event log, append the feed backlog and return the event table.

    The backlog is ingested in bounded micro-batches, so only one is reprocessed after a crash.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    warehouse.load_events(inputs.events)
    EventIngest(warehouse).drain(inputs.stream(MESSAGES))
    return warehouse.scan_events()


def event_load_fresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the event table at the start of the feed's last day, then resume ingestion.

    The job retains its offsets, so the returned table holds only that day's messages.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    messages = inputs.messages
    ingest = EventIngest(warehouse)
    inbox = Inbox(spark, messages.schema)
    is_last_day = F.col("received_at") >= floor_datetime(
        get_max_timestamp(messages, "received_at"), DAY
    )

    warehouse.load_events(inputs.events)
    inbox.deliver(messages.filter(~is_last_day))
    ingest.drain(inbox.stream())

    inbox.deliver(messages.filter(is_last_day))
    ingest.start_fresh(inbox.stream()).awaitTermination()
    return ingest.result()


def event_table_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load events in batches that each span all matches, then compact and return the table."""
    warehouse = _create_scratch_warehouse(spark)
    for batch in split_into_batches(
        Inputs(spark, data_dir).events, F.col("event_id"), 3
    ):
        warehouse.load_events(batch)
    warehouse.consolidate_events()
    return warehouse.scan_events()


def match_event_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored events for the latest season's matches."""
    inputs = Inputs(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    warehouse.load_events(inputs.events)
    latest_season = inputs.matches.agg(F.max("season")).scalar()
    return warehouse.scan_events(
        inputs.matches.filter(F.col("season") == latest_season)
    )


def event_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the event log to a directory as feed messages, then read them back and parse them."""
    feed = TextFeed(new_scratch_path(spark, "topic"))
    feed.publish(wire.encode_events(Inputs(spark, data_dir).events))
    return wire.unpack_encoded(feed.read(spark))


def analyst_sql_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the player mart with read-only SQL for carries per team and position group."""
    inputs = Inputs(spark, data_dir)
    tables = {
        "match_events": wire.enrich_events(inputs.events),
        "players": inputs.players,
    }
    analyst.register_views(tables)
    return analyst.run_read_only_query(spark, CARRIES_BY_POSITION_GROUP_SQL)


def first_run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load (setup, feed ingestion, checks, charts) and return the player mart."""
    inputs = Inputs(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    workflows.run_initial_load(
        warehouse, inputs.players, inputs.matches, inputs.stream(MESSAGES)
    )
    return warehouse.player_match_metrics()


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))
