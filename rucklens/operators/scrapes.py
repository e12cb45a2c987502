"""Parse samples from the text metrics pages that servers expose.

A page contains comments, blank lines and lines like ``name{label="text",...} value``. One malformed
line fails the whole scrape. Each page is validated within its own row, so no shuffle is needed.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rucklens import schemas
from rucklens.functions.server_metrics import DATABASE_JOB, UP

# Possessive quantifiers prevent backtracking and stack overflows on long or malicious pages.
# With (?d), only a line feed ends a line.
_LABEL_VALUE_PATTERN = r'[^"\\\n]*+(?:\\.[^"\\\n]*+)*+'
_LABEL_PATTERN = rf'[A-Za-z_]\w*+="{_LABEL_VALUE_PATTERN}"'
_VALUE_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|NaN|[+-]Inf"
_WHITESPACE_PATTERN = r"[ \t\r]*+"
_SAMPLE_PATTERN = (
    rf"{_WHITESPACE_PATTERN}([A-Za-z_:][\w:]*+)"
    rf"(?:\{{({_LABEL_PATTERN}(?:,{_LABEL_PATTERN})*+,?+)?+\}})?+"
    rf" ++({_VALUE_PATTERN})(?: ++(-?\d{{1,13}}))?+{_WHITESPACE_PATTERN}"
)
_PAGE_PATTERN = (
    rf"(?d)\A(?:(?>{_SAMPLE_PATTERN}|{_WHITESPACE_PATTERN}(?:#.*+)?+)(?:\n|\z))*+\z"
)


def parse_scrapes(
    scrapes: DataFrame, relay_jobs: Collection[str] = (DATABASE_JOB,)
) -> DataFrame:
    """Return one row per sample line of each valid page, plus an ``up`` row per scrape as line 0.

    Servers in ``relay_jobs`` may report for other targets, so their lines' ``job`` and ``instance``
    labels override the scrape's. A line may end with its own timestamp, in epoch milliseconds.
    """
    body_with_up = F.concat(F.lit(f"{UP} 1\n"), "body")
    page = F.when(F.col("body").rlike(_PAGE_PATTERN), body_with_up).otherwise(f"{UP} 0")
    # Replacing and splitting needs one regex match; extracting each group would need four.
    parts = F.split(
        F.regexp_replace("line", rf"(?d)\A{_SAMPLE_PATTERN}\z", "$1\n$2\n$3\n$4"), "\n"
    )
    samples = (
        scrapes.select("*", F.posexplode(F.split(page, "\n")).alias("line_no", "line"))
        .filter(F.col("line").rlike(rf"\A{_WHITESPACE_PATTERN}[^#]"))
        .withColumn("parts", parts)
    )
    metric, labels, raw_value, epoch_millis = (
        F.get("parts", index) for index in range(4)
    )
    is_relayed = F.col("job").isin(*relay_jobs)
    target_columns = [
        F.coalesce(F.when(is_relayed, _extract_label(labels, name)), name).alias(name)
        for name in ("job", "instance")
    ]
    sample_ts = F.timestamp_millis(F.nullif(epoch_millis, F.lit("")).cast("long"))
    return samples.select(
        "scrape_id",
        "line_no",
        metric.alias("metric"),
        *target_columns,
        labels.alias("labels"),
        F.coalesce(sample_ts, "scraped_at").alias("ts"),
        raw_value.cast("double").alias("value"),
    )


def find_failed_scrapes(scrapes: DataFrame) -> DataFrame:
    """Return failed scrapes by cause: ``no_answer``, or ``invalid_page`` with its first bad line."""
    valid_line_pattern = (
        rf"(?d)\A(?:{_SAMPLE_PATTERN}|{_WHITESPACE_PATTERN}(?:#.*+)?+)\z"
    )
    indexed_lines = F.transform(
        F.split("body", "\n"),
        lambda text, index: F.struct(index.alias("index"), text.alias("text")),
    )
    failed = scrapes.filter(
        F.col("body").isNull() | ~F.col("body").rlike(_PAGE_PATTERN)
    )
    malformed_lines = F.filter(
        indexed_lines, lambda line: ~line["text"].rlike(valid_line_pattern)
    )
    return failed.withColumn("bad", malformed_lines).select(
        "scrape_id",
        "job",
        "instance",
        "scraped_at",
        F.when(F.col("body").isNull(), "no_answer")
        .otherwise("invalid_page")
        .alias("cause"),
        F.zeroifnull(F.array_size("bad")).cast("long").alias("bad_lines"),
        (F.get("bad", 0)["index"] + 1).alias("first_bad_line_no"),
        F.get("bad", 0)["text"].alias("first_bad_line"),
    )


def normalize_sample_labels(
    parsed: DataFrame, scrapes: DataFrame, relay_jobs: Collection[str] = (DATABASE_JOB,)
) -> DataFrame:
    """Normalize ``labels`` into a series identifier for all samples ``parsed`` from ``scrapes``.

    Label pairs are sorted, and those that overrode the scrape's job or instance are dropped.
    """
    relay_scrapes = scrapes.filter(F.col("job").isin(*relay_jobs))
    pairs = F.col("pairs")

    def should_keep(pair: Column, index: Column) -> Column:
        names = F.transform(pairs, lambda label: F.substring_index(label, "=", 1))
        name = F.substring_index(pair, "=", 1)
        is_target_label = F.col("relayed").isNotNull() & name.isin("job", "instance")
        return ~(is_target_label & (F.array_position(names, name) == index + 1))

    return (
        parsed.join(
            relay_scrapes.select("scrape_id", F.lit(True).alias("relayed")),
            "scrape_id",
            "left",
        )
        .withColumn(
            "pairs", F.regexp_extract_all("labels", F.lit(f"(?d){_LABEL_PATTERN}"), 0)
        )
        .withColumn(
            "labels", F.array_join(F.sort_array(F.filter(pairs, should_keep)), ",")
        )
        .select(*schemas.SAMPLE.names, "labels")
    )


def filter_server_samples(parsed: DataFrame) -> DataFrame:
    """Return server-level samples, for either the scraped server or one that it relays.

    These have no labels other than ``job`` and ``instance``, which must match the stored target.
    """
    labels = F.col("labels")
    is_server_level = labels.rlike(
        rf'(?d)\A(?:(?:job|instance)="{_LABEL_VALUE_PATTERN}",?+)*+\z'
    )
    for name in ("job", "instance"):
        is_server_level &= F.coalesce(_extract_label(labels, name), name) == F.col(name)
    return parsed.filter(is_server_level).select(*schemas.SAMPLE.names)


def _extract_label(labels: Column, name: str) -> Column:
    """Return the raw value of the first label called ``name``, or null if there is none."""
    pattern = (
        rf'(?d)\A(?:(?!{name}=){_LABEL_PATTERN},)*+{name}="({_LABEL_VALUE_PATTERN})"'
    )
    label_value = F.get(F.regexp_extract_all(labels, F.lit(pattern), 1), 0)
    return F.when(labels.contains(f"{name}="), label_value)
