"""Factory functions for test input rows. All names and values are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rucklens import schemas

BASE_TIMESTAMP = datetime(2026, 3, 1, tzinfo=UTC)


def timestamp_at(seconds: float) -> datetime:
    """Return ``BASE_TIMESTAMP`` (midnight UTC) offset by ``seconds``."""
    return BASE_TIMESTAMP + timedelta(seconds=seconds)


def make_event(**overrides: object) -> dict:
    """Build an event row that defaults to a successful pass in midfield."""
    defaults = (
        1,
        1,
        1,
        1,
        10,
        "pass",
        50.0,
        34.0,
        0,
        "success",
        1,
        1,
        0,
        BASE_TIMESTAMP,
    )
    return dict(zip(schemas.EVENT.names, defaults)) | overrides


def make_player(**overrides: object) -> dict:
    return (
        dict(zip(schemas.PLAYER.names, (10, "Ёж Тестов", 1, "lock", "forwards")))
        | overrides
    )


def match(**overrides: object) -> dict:
    defaults = (1, 1, 2, "Test Cup", 2026, "Test Park", date(2026, 3, 1), 20, 10)
    return dict(zip(schemas.MATCH.names, defaults)) | overrides


def sample(
    seconds: float, value: float | None, metric: str = "up", **labels: str
) -> dict:
    fields = {"metric": metric, "ts": timestamp_at(seconds), "value": value}
    return {"job": "clickhouse", "instance": "db.invalid:1"} | fields | labels


def make_event_line(**overrides: object) -> str:
    """Build an event serialized as a JSON line in the feed format."""
    return json.dumps(
        make_event(**overrides), default=lambda ts: f"{ts:%Y-%m-%d %H:%M:%S}"
    )


def messages(values: Iterable[str | None], first_offset: int = 0) -> list[dict]:
    """Build one message per value, with consecutive offsets and timestamps one second apart."""
    return [
        {"message_offset": offset, "received_at": timestamp_at(offset), "value": value}
        for offset, value in enumerate(values, first_offset)
    ]


def table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(table(schema, rows), schema)
