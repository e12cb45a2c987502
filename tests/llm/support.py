"""Test helpers for building small corpora. All text is synthetic."""

from collections.abc import Iterable, Sequence
from random import Random
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rucklens.toolkit.combine import create_literal_df


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_literal_df(spark, StructType.fromDDL(schema), rows)


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts with a sequential ``doc_id`` starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect values in ascending ``doc_id`` order: bare for one column, as tuples for several."""
    records = df.select("doc_id", *columns).toArrow().sort_by("doc_id").to_pylist()
    values = [tuple(record[name] for name in columns) for record in records]
    return values if len(columns) > 1 else [value for (value,) in values]


def words(rng: Random, count: int, alphabet: str = ascii_lowercase) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 19))) for _ in range(count)]


def generate_text(rng: Random, count: int, alphabet: str = ascii_lowercase) -> str:
    return " ".join(words(rng, count, alphabet))


def shingles(tokens: Sequence[str], length: int = 5) -> set[tuple[str, ...]]:
    """Return distinct ``length``-token shingles. Shorter input gives one; empty input, none."""
    starts = range(max(len(tokens) - length + 1, 1)) if tokens else ()
    return {tuple(tokens[start : start + length]) for start in starts}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def create_unoptimised_session(spark: SparkSession) -> SparkSession:
    """Create a session with 24 shuffle partitions and no auto-broadcast or skew join handling."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    return session


def largest_task_share(df: DataFrame) -> float:
    """Disable AQE coalescing and return the fraction of rows in the largest output partition."""
    df.sparkSession.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)
