"""Tests for publishing messages to a directory with TextFeed. All events are synthetic."""

import gzip

from rucklens import schemas
from rucklens.operators import wire
from rucklens.sources.feed import TextFeed
from tests.support.build import make_event, make_dataframe
from tests.support.compare import rows


def test_published_messages_are_compressed_and_round_trip(spark, tmp_path):
    events = [make_event(event_id=i // 2, outcome='"да"\r\n') for i in range(2_000)]
    messages_df = wire.encode_events(
        make_dataframe(spark, schemas.EVENT, events)
    ).coalesce(1)
    feed = TextFeed(str(tmp_path))
    feed.publish(messages_df)
    assert rows(feed.read(spark), "value") == rows(messages_df)
    stored_bytes = sum(file.stat().st_size for file in tmp_path.glob("part-*"))
    assert stored_bytes < sum(len(value) for (value,) in rows(messages_df)) / 5


def test_publish_splits_large_partition_into_multiple_files(spark, tmp_path):
    messages_df = spark.range(300_000, numPartitions=1).selectExpr(
        "string(id) AS value"
    )
    TextFeed(str(tmp_path)).publish(messages_df)
    line_counts = [
        gzip.decompress(file.read_bytes()).count(b"\n")
        for file in tmp_path.glob("part-*")
    ]
    assert sorted(line_counts) == [50_000, 250_000]


def test_compression_can_be_disabled_and_mixed_files_are_readable(spark, tmp_path):
    messages_df = wire.encode_events(
        make_dataframe(spark, schemas.EVENT, [make_event()])
    )
    TextFeed(str(tmp_path), {"compression": "none"}).publish(messages_df)
    assert (
        "".join(file.read_text() for file in tmp_path.glob("part-*"))
        == messages_df.first()[0] + "\n"
    )
    TextFeed(str(tmp_path)).publish(messages_df)
    assert rows(TextFeed(str(tmp_path)).read(spark), "value") == rows(messages_df) * 2
