"""Tests for warehouse loads, scans, SQL queries and source feeds.

The malformed messages and malicious SQL statements are synthetic test data.
"""

import pytest
from pyspark.errors import StreamingQueryException

from rucklens import schemas
from rucklens.functions.zones import Pitch
from rucklens.operators.wire import Tally
from rucklens.plans import workflows
from rucklens.sources.analyst import StatementRefused
from rucklens.sources.feed import KafkaFeed
from rucklens.sources.inputs import Inputs
from rucklens.sources.warehouse import TooManyBrokenMessages, Warehouse
from rucklens.streaming.ingest import EventIngest
from rucklens.streaming.replay import Inbox
from tests.support.build import (
    timestamp_at,
    make_event,
    make_dataframe,
    make_event_line,
    match,
    messages,
    make_player,
)
from tests.support.compare import assert_same_rows, rows


def make_populated_warehouse(spark, path):
    warehouse = Warehouse(spark, str(path))
    roster = [make_player(), make_player(player_id=11, player_name="Other", team_id=2)]
    warehouse.setup(
        make_dataframe(spark, schemas.PLAYER, roster),
        make_dataframe(spark, schemas.MATCH, [match()]),
    )
    events = [
        make_event(match_id=1),
        make_event(match_id=2, player_id=11),
        make_event(match_id=5_000),
    ]
    warehouse.load_events(make_dataframe(spark, schemas.EVENT, events))
    return warehouse


@pytest.fixture(scope="module")
def shared(spark, tmp_path_factory):
    return make_populated_warehouse(spark, tmp_path_factory.mktemp("warehouse"))


def test_scan_events_filters_by_match_ids_or_dataframe(spark, shared):
    duplicate_matches_df = make_dataframe(spark, schemas.MATCH, [match(match_id=2)] * 2)
    assert rows(shared.scan_events([1, 5_000, 77]), "match_id") == [(1,), (5_000,)]
    assert rows(shared.scan_events(duplicate_matches_df), "match_id") == [(2,)]
    assert shared.scan_events([]).isEmpty()
    assert shared.scan_events().schema == schemas.STORED_EVENT


def test_catalog_reflects_every_write_across_sessions(spark, tmp_path):
    writer_session = spark.newSession()
    reader_session = spark.newSession()
    warehouse = Warehouse(
        writer_session, str(tmp_path / "club's store"), database="club"
    )
    warehouse.setup(
        make_dataframe(writer_session, schemas.PLAYER, [make_player()]),
        make_dataframe(writer_session, schemas.MATCH, []),
    )

    def assert_row_counts(event_count, player_count):
        for name, expected in (
            ("match_events", event_count),
            ("players", player_count),
        ):
            assert (
                writer_session.table(name).count()
                == reader_session.table(f"club.{name}").count()
                == expected
            )
        assert writer_session.table("v_player_match_metrics").count() == min(
            event_count, player_count
        )

    assert_row_counts(0, 1)
    for match_id in (1, 5_000):
        warehouse.load_events(
            make_dataframe(
                writer_session, schemas.EVENT, [make_event(match_id=match_id)]
            )
        )
    warehouse.consolidate_events()
    warehouse.refresh_players(
        make_dataframe(writer_session, schemas.PLAYER, [make_player()] * 3)
    )
    assert_row_counts(2, 3)
    warehouse.reset_events()
    assert_row_counts(0, 3)
    assert reader_session.table("club.match_events").schema == schemas.STORED_EVENT


@pytest.mark.parametrize(
    "conventions",
    [{}, {"team_names": {3: "O'Test \\ RFC"}, "pitch": Pitch(32.9, 60, 2, 1)}],
)
def test_catalog_mart_views_match_operator_output(
    spark, awkward_dir, tmp_path, conventions
):
    inputs = Inputs(spark, awkward_dir)
    database = f"conventions_{len(conventions)}"
    warehouse = Warehouse(spark, str(tmp_path), database=database, **conventions)
    warehouse.setup(inputs.players, inputs.matches)
    warehouse.load_events(inputs.events)
    for mart in (warehouse.player_match_metrics, warehouse.player_zone_activity):
        assert_same_rows(
            spark.newSession().table(f"{database}.v_{mart.__name__}"), mart()
        )


def test_sql_accepts_ctes_joins_and_comments(shared):
    result_df = shared.sql(
        """WITH busy AS (SELECT match_id, 'reflect(); --' AS note FROM v_player_zone_activity)
           SELECT match_id FROM busy LEFT JOIN matches USING (match_id) -- newest first
           ORDER BY match_id DESC;"""
    )
    assert [row.match_id for row in result_df.collect()] == [5_000, 2, 1]


@pytest.mark.parametrize(
    "statement",
    [
        "INSERT INTO players SELECT * FROM players",
        "WITH p AS (SELECT * FROM players) INSERT OVERWRITE players SELECT * FROM p",
        "FROM players INSERT INTO players SELECT *",
        "CREATE TABLE copy USING parquet AS SELECT 1",
        "/* SELECT */ CREATE OR REPLACE TEMP VIEW players AS SELECT 1",
        "SELECT 1); DROP VIEW players; SELECT (1",
        "EXECUTE IMMEDIATE 'DROP VIEW players'",
        "BEGIN DROP VIEW players; END",
        "SET spark.sql.ansi.enabled = false",
        "SELECT (SELECT reflect('java.lang.Math', 'random'))",
        f"SELECT {'1, ' * 40} IDENTIFIER('try_' || 'reflect')('java.lang.Math', 'random') AS last",
        "SELECT TRANSFORM(player_id) USING 'cat' AS id FROM players",
    ],
)
def test_sql_rejects_unsafe_statements(spark, shared, statement):
    with pytest.raises(StatementRefused):
        shared.sql(statement)
    assert spark.table("players").count() == 2 and not spark.catalog.tableExists("copy")


def test_dashboard_refresh_overwrites_previous_export(shared, tmp_path):
    workflows.refresh_dashboard(shared, str(tmp_path))
    exported = workflows.refresh_dashboard(shared, str(tmp_path), teams=["Ак Барс"])
    assert {folder.name for folder in tmp_path.iterdir()} == set(exported)
    assert [rows(chart_df, "player_name") for chart_df in exported.values()] == [
        [("Other",)]
    ] * 4


def test_full_refresh_replaces_all_events_unless_error_tolerance_is_exceeded(
    spark, tmp_path
):
    warehouse = make_populated_warehouse(spark, tmp_path)
    # Three malformed lines across two messages.
    backlog_df = make_dataframe(
        spark,
        schemas.MESSAGE,
        messages([f"{make_event_line(match_id=9)}\n{{\n}}", "oops"]),
    )
    with pytest.raises(TooManyBrokenMessages):
        warehouse.load_messages(backlog_df, fresh=True, tolerance=1)
    assert warehouse.scan_events().count() == 3
    stats = warehouse.load_messages(backlog_df, fresh=True, tolerance=2)
    assert stats == Tally(lines=4, events=1, broken_lines=3, broken_messages=2)
    assert rows(warehouse.sql("SELECT match_id FROM match_events")) == [(9,)]
    assert rows(warehouse.quarantine.read(), "raw_line") == [("oops",), ("{",), ("}",)]


def test_ingest_restarts_without_data_loss_after_malformed_messages(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    inbox = Inbox(spark, schemas.MESSAGE)
    inbox.deliver(
        make_dataframe(spark, schemas.MESSAGE, messages([make_event_line(), "oops"]))
    )
    with pytest.raises(StreamingQueryException, match="1 broken messages"):
        EventIngest(warehouse, tolerance=0).drain(inbox.stream())
    assert warehouse.scan_events().isEmpty()
    EventIngest(warehouse).drain(inbox.stream())
    assert warehouse.scan_events().count() == warehouse.quarantine.read().count() == 1


def test_kafka_records_are_converted_to_message_schema(spark):
    record = (None, "сбой".encode(), 3, 42, timestamp_at(0))
    kafka_schema = (
        "key binary, value binary, partition int, offset long, timestamp timestamp"
    )
    messages_df = KafkaFeed.as_messages(spark.createDataFrame([record], kafka_schema))
    assert messages_df.schema == schemas.MESSAGE
    assert rows(messages_df) == [(3 * 2**48 + 42, timestamp_at(0), "сбой")]


def test_kafka_options_can_be_overridden():
    feed = KafkaFeed("broker.invalid:9092", "events", {"startingOffsets": "latest"})
    assert feed.read_options().items() >= {
        ("subscribe", "events"),
        ("startingOffsets", "latest"),
    }
    assert feed.write_options().items() >= {("topic", "events"), ("kafka.acks", "all")}
