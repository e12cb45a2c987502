"""End-to-end tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from rucklens import cli, schemas
from rucklens.plans.catalog import QUERIES
from rucklens.plans.definitions import build_sql_definition
from rucklens.sources.inputs import Inputs
from rucklens.sources.monitoring import MonitoringStore
from rucklens.sources.warehouse import Warehouse
from rucklens.streaming.replay import Inbox
from tests.support.build import timestamp_at, make_dataframe
from tests.support.compare import assert_same_rows, rows, run_sql


@pytest.fixture
def run(spark, tmp_path_factory):
    """Provide a CLI runner that asserts success and returns the command's output, if any."""

    def run_command(*args):
        output_path = tmp_path_factory.mktemp("output") / "result"
        assert cli.main(["--output", str(output_path), *map(str, args)], spark) == 0
        return spark.read.parquet(str(output_path)) if output_path.exists() else None

    return run_command


def arrived(df):
    inbox = Inbox(df.sparkSession, df.schema)
    inbox.deliver(df)
    return inbox.path


def test_initial_load_and_replay_into_second_warehouse(
    spark, run, awkward_dir, tmp_path
):
    def run_reference_query(name):
        return run_sql(awkward_dir, build_sql_definition(name))

    source_dir = tmp_path / "first"
    target_dir = tmp_path / "second"
    topic_dir = tmp_path / "topic"
    feed_args = ["--archive", arrived(Inputs(spark, awkward_dir).messages)]
    dimension_args = [
        f"--{name}={awkward_dir}/{name}.parquet" for name in ("players", "matches")
    ]

    checks = run("first-run", source_dir, *dimension_args, *feed_args)
    run("ingest", source_dir, *feed_args)
    assert_same_rows(run("verify", source_dir), checks)
    assert_same_rows(
        run("sql", source_dir, "TABLE match_events"),
        run_reference_query("event_stream_ingest"),
    )
    leaderboard = run("follow", source_dir, "leaderboards", *feed_args)
    assert_same_rows(leaderboard, run_reference_query("stream_match_leaderboard"))

    run("publish", source_dir, "--lines", topic_dir, "--match", 7)
    run("setup", target_dir, *dimension_args)
    run("load", target_dir, "--events", f"{awkward_dir}/match_events.parquet")
    run(
        "ingest",
        target_dir,
        "--lines",
        topic_dir,
        "--fresh",
        "--feed-option",
        "maxFilesPerTrigger",
        1,
    )
    run("consolidate", target_dir)
    run("refresh", target_dir, "players", f"{awkward_dir}/players.parquet")
    replayed_df = Warehouse(spark, str(target_dir)).scan_events()
    assert_same_rows(replayed_df, Warehouse(spark, str(source_dir)).scan_events([7]))

    team_names_path = tmp_path / "names.json"
    charts_dir = tmp_path / "charts"
    team_names_path.write_text('{"3": "Testers"}')
    dashboard_df = run(
        "dashboard",
        target_dir,
        charts_dir,
        "--team-names",
        team_names_path,
        "--team",
        "Testers",
    )
    assert set(rows(dashboard_df, "team_name")) == {("Testers",), (None,)}
    assert len(list(charts_dir.iterdir())) == 4


def test_metric_scrapes_produce_panels_and_alerts(spark, run, awkward_dir, tmp_path):
    inputs = Inputs(spark, awkward_dir)
    rules_path = tmp_path / "rules.json"
    rule = dict(
        name="Seen", severity="info", metric="plain", comparison=">", threshold=0
    )
    rules_path.write_text(json.dumps([rule]))

    scrapes_dir = arrived(inputs.scrapes)
    run("scrapes", tmp_path, scrapes_dir)
    alert_states = run("alerts", tmp_path, "--rules", rules_path)
    assert set(rows(alert_states, "alert", "state")) == {("Seen", "firing")}
    streaming_alerts = run(
        "watch", tmp_path, "alerts", "--pages", scrapes_dir, "--rules", rules_path
    )
    history = MonitoringStore(spark, str(tmp_path)).history.read()
    assert_same_rows(streaming_alerts.drop("summary", "description"), history)
    panels = run("panels", tmp_path, "--end", "2026-03-01 01:00")
    assert panels.columns == ["panel", *schemas.SAMPLE.names]
    assert rows(panels, "panel") == [("availability",)] * 4
    status = run(
        "watch", tmp_path, "availability", "--samples", arrived(inputs.samples)
    )
    assert_same_rows(
        status, run_sql(awkward_dir, build_sql_definition("availability_status"))
    )


def test_relayed_sample_fires_alert_for_its_instance_label(spark, run, tmp_path):
    # Synthetic scrape. Only the database job relays samples; extra labels aren't server-level.
    body = 'load 1\nload{instance="b"} 9\nload{instance="c",disk="d"} 9'
    scrapes = [
        {
            "scrape_id": i,
            "job": job,
            "instance": "a",
            "scraped_at": timestamp_at(0),
            "body": body,
        }
        for i, job in enumerate(["clickhouse", "prometheus"])
    ]
    rule = {"name": "Busy", "severity": "warning", "metric": "load", "comparison": ">"}
    rule |= {
        "threshold": 5,
        "summary": "{instance} is busy",
        "description": "Look at {job}.",
    }
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(json.dumps([rule]))
    scrapes_dir = arrived(make_dataframe(spark, schemas.SCRAPE, scrapes))
    run("scrapes", tmp_path, scrapes_dir)
    for command in (
        ["alerts", tmp_path],
        ["watch", tmp_path, "alerts", "--pages", scrapes_dir],
    ):
        firing_alerts = run(*command, "--rules", rules_path).filter("state = 'firing'")
        assert rows(firing_alerts, "summary", "description") == [
            ("b is busy", "Look at clickhouse.")
        ]


def test_all_queries_are_listed_in_help_and_docs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert all(
        f"\n{name}: " in help_text and f"| `{name}` |" in docs_text for name in QUERIES
    )


def test_prints_results_to_stdout_and_errors_to_stderr(
    spark, awkward_dir, tmp_path, capsys
):
    assert cli.main(["query", "event_row_count", awkward_dir], spark) == 0
    assert "match_events rows" in capsys.readouterr().out

    def get_sql_error(statement):
        assert cli.main(["sql", str(tmp_path), statement], spark) == 1
        return capsys.readouterr().err

    assert "no warehouse" in get_sql_error("SELECT 1")
    Warehouse(spark, str(tmp_path)).events.create()
    assert "read-only" in get_sql_error("DROP VIEW players")
    assert "shoe_size" in get_sql_error("SELECT shoe_size FROM players")
