"""Tests for the physical plan properties that jobs need to scale to large tables."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame

from rucklens import schemas
from rucklens.operators import marts, scrapes, wire
from rucklens.plans.catalog import QUERIES
from rucklens.sources.inputs import Inputs
from rucklens.sources.tables import BY_MATCH, KeyedTable
from rucklens.sources.warehouse import Warehouse

# The JVM does not JIT-compile methods above this bytecode size, so they run several times slower.
JIT_METHOD_SIZE_LIMIT = 8_000


def plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


@pytest.fixture(scope="module")
def huge(spark):
    """Return a session with AQE and auto-broadcast disabled, giving static large-table plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


@pytest.mark.parametrize(
    "name, most_shuffles",
    {
        "events_with_zones": 0,
        "series_last_hour": 0,
        "gain_line_success_by_zone": 1,
        "latest_values": 1,
        "possession_phases": 1,
        "possession_summary": 2,
        "gauge_series": 2,
        "counter_rate": 2,
        "match_timeline": 2,
        "event_domain_audit": 2,
        "duplicate_event_ids": 2,
        "match_report": 3,
        "alert_failed_queries": 3,
        "player_match_metrics": 4,
        "player_zone_activity": 4,
        "gain_line_chart": 5,
        "zone_heatmap": 5,
        "season_leaderboards": 6,
    }.items(),
)
def test_plans_stay_within_shuffle_limit_without_broadcasts(
    huge, awkward_dir, name, most_shuffles
):
    result = QUERIES[name](huge, awkward_dir)
    assert not re.search("Broadcast|Cartesian|Python|Pandas", plan(result))
    assert len(re.findall(r"\bExchange ", plan(result))) <= most_shuffles
    assert_within_jit_limit(result)


def assert_within_jit_limit(df: DataFrame) -> None:
    method_sizes = re.findall(r"maxMethodCodeSize:(-?\d+)", plan(df, "codegen"))
    assert method_sizes and all(
        0 < int(size) < JIT_METHOD_SIZE_LIMIT for size in method_sizes
    )


def test_player_mart_prunes_columns_and_aggregates_before_join(huge, awkward_dir):
    plan_text = plan(QUERIES["player_match_metrics"](huge, awkward_dir))
    columns = "match_id:bigint,player_id:bigint,event_type:string,gain_line:tinyint,outcome:string"
    assert f"ReadSchema: struct<{columns}>" in plan_text
    assert "Aggregate" not in plan_text.partition("SortMergeJoin")[0]


def test_metric_and_time_filters_are_pushed_down_to_every_scan(huge, awkward_dir):
    plan_text = plan(QUERIES["monitoring_dashboard"](huge, awkward_dir))
    pushed_filters = re.findall("PushedFilters: .*", plan_text)
    assert len(pushed_filters) == 4
    assert all(
        "In(metric" in filters and "GreaterThanOrEqual(ts" in filters
        for filters in pushed_filters
    )


def test_top_n_limits_are_applied_before_shuffle(huge, awkward_dir):
    assert "TakeOrderedAndProject" in plan(QUERIES["zone_heatmap"](huge, awkward_dir))
    leaderboard_plan = plan(QUERIES["season_leaderboards"](huge, awkward_dir))
    assert re.search("WindowGroupLimit.*Partial", leaderboard_plan)


def test_feed_messages_are_parsed_once_despite_downstream_filters(huge, awkward_dir):
    messages = huge.read.parquet(f"{awkward_dir}/event_messages.parquet")
    events = wire.enrich_events(wire.decode_events(messages)).where(
        "match_id > 1 AND half = 2"
    )
    assert (
        plan(events).count("from_json(") == plan(events).count("regexp_replace(") == 1
    )
    assert "Exchange" not in plan(events)
    assert_within_jit_limit(events)


def test_scrapes_are_parsed_without_shuffle(huge, awkward_dir):
    samples = scrapes.parse_scrapes(
        huge.read.parquet(f"{awkward_dir}/metric_scrapes.parquet")
    )
    assert (
        "Exchange" not in plan(samples) and plan(samples).count("regexp_replace(") == 1
    )
    assert_within_jit_limit(samples)


def test_keyed_table_partial_read_prunes_partitions_in_every_load(
    huge, awkward_dir, tmp_path
):
    counts = marts.aggregate_kpi_counts(Inputs(huge, awkward_dir).events)
    table = KeyedTable(
        huge, str(tmp_path), schemas.KPI_COUNTS, marts.APPEARANCE_KEY, [BY_MATCH]
    )
    for _ in range(3):
        table.upsert(counts)
    plan_text = plan(table.read(near=counts.where("match_id = 1024")))
    partition_filters = re.findall(r"PartitionFilters: \[[^\]]*", plan_text)
    assert partition_filters and all(
        re.search(r"match_range#\w+ = 1\)", filters) for filters in partition_filters
    )


def test_scan_by_match_id_prunes_partitions(huge, awkward_dir, tmp_path):
    warehouse = Warehouse(huge, str(tmp_path))
    warehouse.load_events(Inputs(huge, awkward_dir).events)
    plan_text = plan(warehouse.scan_events([1024]))
    assert re.search(r"PartitionFilters: \[[^\]]*match_range#\w+ = 1\)", plan_text)
    assert "EqualTo(match_id,1024)" in plan_text
