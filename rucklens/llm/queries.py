"""Run the corpus operators on a folder of input tables with default settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rucklens.llm import tables
from rucklens.llm.decontamination import find_contamination
from rucklens.llm.jaccard_join import jaccard_join
from rucklens.llm.language_id import identify_languages, train_identifier
from rucklens.llm.line_chunks import remove_repeated_chunks
from rucklens.llm.lm_scoring import score_documents
from rucklens.llm.mixing import assign_copies, cyclic_weights
from rucklens.llm.sentence_spans import remove_repeated_spans

#: Weights assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate line chunks across the corpus, keeping the first occurrence."""
    return remove_repeated_chunks(_texts(spark, folder))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate sentence spans across the corpus, keeping the first occurrence."""
    return remove_repeated_spans(_texts(spark, folder))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of linked documents."""
    return jaccard_join(_texts(spark, folder)).with_classes().drop("text")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matches."""
    flagged = find_contamination(
        _texts(spark, folder), tables.read_benchmark(spark, folder)
    )
    return flagged.select("doc_id", "contaminated", "matches")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix."""
    mix_plan = assign_copies(
        tables.read_documents(spark, folder), cyclic_weights(SOURCE_WEIGHTS)
    )
    n_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", n_words, "source", "copies"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood under a trigram model trained on 80% of the corpus."""
    scored = score_documents(_texts(spark, folder), learn_from=~_in_fold(1, of=5))
    metric_cols = "n_tokens", "n_known", "train_tokens", "base_score", "score"
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), *metric_cols)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on labels from 75% of the corpus."""
    docs = tables.read_documents(spark, folder).withColumn(
        "held_out", _in_fold(2, of=4)
    )
    predictions = identify_languages(
        docs, train_identifier(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_documents(spark, folder).select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` modulo ``of`` is ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
