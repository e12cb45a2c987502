"""Registers a warehouse in the Spark catalog so other sessions and tools can query it by name."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

from rucklens import schemas
from rucklens.functions.kpis import KPIS, Kpi
from rucklens.functions.teams import UNNAMED_TEAM_PREFIX
from rucklens.functions.zones import MIDFIELD, OPP_22, OWN_22, Pitch
from rucklens.sources.loads import Load
from rucklens.sources.tables import Table
from rucklens.toolkit.files import Folder


def create_database(spark: SparkSession, database: str, path: str) -> None:
    """Create ``database`` at ``path`` if it does not exist."""
    location = _quote_literal(Folder(spark, path).uri())
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {location}"
    )


class PublishedTable:
    """A table's catalog entry: a view that filters an external table to the current loads.

    Replacing the view is atomic, so catalog readers also never see a partial update.
    """

    def __init__(self, table: Table) -> None:
        self._table = table
        self._entered: set[Load] = set()

    def update(self, database: str, name: str) -> None:
        """Point ``database.name`` at the current snapshot, listing partitions of new loads only."""
        table, spark = self._table, self._table.spark
        view, external_table = (
            f"{_quote_identifier(database)}.{_quote_identifier(part)}"
            for part in (name, f"{name}_loads")
        )
        full_schema = schemas.schema(table.file_schema, table.partition_schema)
        current = table.loads.current()
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {external_table} ({full_schema.toDDL()}) USING parquet
            PARTITIONED BY ({", ".join(table.partition_schema.names)})
            LOCATION {_quote_literal(Folder(spark, table.path).uri())}
        """)
        specs = [
            spec
            for load in set(current) - self._entered
            for spec in self._partitions(load)
        ]
        if specs:
            spark.sql(
                f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(specs)}"
            )
        load_names = ", ".join(_quote_literal(load.name) for load in current) or "NULL"
        spark.sql(f"""
            CREATE OR REPLACE VIEW {view} AS
            SELECT {", ".join(table.schema.names)} FROM {external_table} WHERE load IN ({load_names})
        """)
        self._entered = set(current)

    def _partitions(self, load: Load) -> list[str]:
        """Build a ``PARTITION`` clause for each ``column=number`` partition path in ``load``."""
        paths: list[list[str]] = [[]]
        for partitioning in self._table.folders:
            paths = [
                [*path, name]
                for path in paths
                for name in self._names_in(load.folder, *path)
                if re.fullmatch(rf"{partitioning.column}=-?\d+", name)
            ]
        load_spec = f"load={_quote_literal(load.name)}"
        return [f"PARTITION ({', '.join([load_spec, *path])})" for path in paths]

    def _names_in(self, *path: str) -> list[str]:
        return Folder(self._table.spark, "/".join([self._table.path, *path])).names()


def publish_marts(
    spark: SparkSession, database: str, team_names: Mapping[int, str], pitch: Pitch
) -> None:
    """Create both marts as views over the published tables, so they reflect later changes.

    The catalog can only store SQL, so this duplicates the logic in :mod:`rucklens.operators.marts`.
    A test checks that the two implementations match.
    """
    database = _quote_identifier(database)
    team_name = _team_name_sql(team_names)
    spark.sql(f"""
        CREATE OR REPLACE VIEW {database}.v_player_match_metrics AS
        WITH counts AS (
            SELECT match_id, player_id, {", ".join(map(_kpi_counts_sql, KPIS))}
            FROM {database}.match_events GROUP BY ALL
        ), roster AS (
            SELECT *, count(*) AS listings FROM {database}.players GROUP BY ALL
        )
        SELECT match_id, player_id, player_name, team_id, {team_name}, position, position_group,
               {", ".join(map(_kpi_metrics_sql, KPIS))}
        FROM counts JOIN roster USING (player_id)
    """)
    spark.sql(f"""
        CREATE OR REPLACE VIEW {database}.v_player_zone_activity AS
        WITH counts AS (
            SELECT match_id, player_id, {_zone_sql(pitch)} AS zone, event_type, count(*) AS events
            FROM {database}.match_events GROUP BY ALL
        ), roster AS (
            SELECT player_id, player_name, team_id, count(*) AS listings
            FROM {database}.players GROUP BY ALL
        )
        SELECT match_id, player_id, player_name, team_id, {team_name},
               zone AS field_zone, event_type, events * listings AS events_count
        FROM counts JOIN roster USING (player_id)
    """)


def _kpi_counts_sql(kpi: Kpi) -> str:
    return (
        f"count_if({kpi.attempted_when}) AS {kpi.attempts}, "
        f"count_if({kpi.attempted_when} AND {kpi.successful_when}) AS {kpi.successes}"
    )


def _kpi_metrics_sql(kpi: Kpi) -> str:
    percent = f"try_divide(100D * {kpi.successes}, {kpi.attempts})"
    return (
        f"{kpi.attempts} * listings AS {kpi.attempts}, "
        f"{kpi.successes} * listings AS {kpi.successes}, "
        f"zeroifnull(rint({percent} * 100) / 100) AS {kpi.pct}"
    )


def _team_name_sql(names: Mapping[int, str]) -> str:
    cases = [
        f"if(team_id = {team_id:d}, {_quote_literal(name)}, NULL)"
        for team_id, name in names.items()
    ]
    fallback = f"{_quote_literal(UNNAMED_TEAM_PREFIX)} || team_id"
    return f"coalesce({', '.join([*cases, fallback])}) AS team_name"


def _zone_sql(pitch: Pitch) -> str:
    upwards = f"team_id = {pitch.attacks_upwards}"
    downwards = f"team_id = {pitch.attacks_downwards}"
    return f"""CASE
        WHEN {upwards} AND x_coord < {pitch.low_line}D THEN '{OWN_22}'
        WHEN {upwards} AND x_coord >= {pitch.high_line}D THEN '{OPP_22}'
        WHEN {downwards} AND x_coord < {pitch.low_line}D THEN '{OPP_22}'
        WHEN {downwards} AND x_coord > {pitch.high_line}D AND NOT isnan(x_coord) THEN '{OWN_22}'
        ELSE '{MIDFIELD}'
    END"""


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
