"""Readers for the corpus tables in an input folder."""

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus, whose columns are listed in :data:`DOCUMENT_COLUMNS`."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw web pages (``page_id``, ``url``, ``html``)."""
    return spark.read.parquet(f"{folder}/pages.parquet")


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Read the benchmark items (``item_id``, ``text``) that must be excluded from training data."""
    return spark.read.parquet(f"{folder}/benchmark.parquet")
