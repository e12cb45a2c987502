"""Subcommands for server monitoring."""

from argparse import Namespace
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rucklens import schemas
from rucklens.cli.options import (
    command,
    mutually_exclusive,
    option,
    stream_settings_from_args,
    pace_options,
)
from rucklens.functions.clock import HOUR
from rucklens.operators import health
from rucklens.operators.alerts import (
    STANDARD_RULES,
    AlertRule,
    rules_from_json,
    with_annotations,
)
from rucklens.operators.scrapes import parse_scrapes, filter_server_samples
from rucklens.operators.timeseries import get_max_timestamp
from rucklens.sources.inputs import read_parquet
from rucklens.sources.monitoring import MonitoringStore
from rucklens.streaming.ingest import ScrapeIngest
from rucklens.streaming.monitoring import LiveAlerts, LiveAvailability, LiveCounters


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _load_rules(path: str) -> list[AlertRule]:
    return rules_from_json(Path(path).read_text(encoding="utf-8"))


_STORE = option("store", "the monitoring store's folder")
_SAMPLES = option("--samples", "samples as Parquet, instead of the store's")
_RULES = option(
    "--rules", "a JSON file of alert rules", type=_load_rules, default=STANDARD_RULES
)


@command(
    _STORE,
    option("pages", "the folder in which scrapes arrive, as Parquet"),
    pace_options,
)
def scrapes(spark: SparkSession, args: Namespace) -> None:
    """Parse new metric scrapes and store their samples."""
    raw_scrapes = read_parquet(spark, args.pages, schemas.SCRAPE, streaming=True)
    ScrapeIngest(MonitoringStore(spark, args.store)).drain(
        raw_scrapes, stream_settings_from_args(args)
    )


@command(
    _STORE,
    _SAMPLES,
    option(
        "--start", "an ISO time, UTC unless it has an offset", type=_parse_timestamp
    ),
    option(
        "--end",
        "likewise; by default the time of the latest sample",
        type=_parse_timestamp,
    ),
)
def panels(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute every panel of the server-health dashboard, by default for the last hour."""
    samples = _read_stored_samples(spark, args)
    end = args.end or get_max_timestamp(samples)
    return health.monitoring_dashboard(samples, args.start or end - HOUR, end)


@command(_STORE, _SAMPLES, _RULES)
def alerts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate the alert rules, store their history and show their current state."""
    store = MonitoringStore(spark, args.store)
    return with_annotations(
        store.evaluate_alerts(_read_stored_samples(spark, args), args.rules), args.rules
    )


@command(
    _STORE,
    option(
        "job", "what to keep current", choices=["availability", "counters", "alerts"]
    ),
    mutually_exclusive(
        option("--samples", "a folder in which samples arrive, as Parquet"),
        option("--pages", "a folder in which scrapes arrive, as Parquet"),
    ),
    _RULES,
    pace_options,
)
def watch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming monitoring job on incoming samples or scrapes."""
    job_dir = f"{args.store}/live/{args.job}"
    if args.job == "availability":
        job = LiveAvailability(spark, job_dir)
    elif args.job == "counters":
        job = LiveCounters(spark, job_dir)
    else:
        job = LiveAlerts(spark, job_dir, args.rules)
    job.drain(_read_streaming_samples(spark, args), stream_settings_from_args(args))
    return (
        with_annotations(job.result(), args.rules)
        if args.job == "alerts"
        else job.result()
    )


def _read_streaming_samples(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.samples:
        return read_parquet(spark, args.samples, schemas.SAMPLE, streaming=True)
    raw_scrapes = read_parquet(spark, args.pages, schemas.SCRAPE, streaming=True)
    return filter_server_samples(parse_scrapes(raw_scrapes))


def _read_stored_samples(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.samples:
        return read_parquet(spark, args.samples, schemas.SAMPLE)
    return filter_server_samples(MonitoringStore(spark, args.store).samples.read())


COMMANDS = (scrapes, panels, alerts, watch)
