"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last return the ``documents`` schema. See :mod:`rucklens.llm` for how the operators handle
null, empty and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rucklens.llm import tables
from rucklens.llm.decontamination import find_contamination
from rucklens.llm.frames import checkpoint
from rucklens.llm.jaccard_join import jaccard_join
from rucklens.llm.language_id import identify_languages, train_identifier
from rucklens.llm.line_chunks import remove_repeated_chunks
from rucklens.llm.mixing import assign_copies, explode_copies, cyclic_weights
from rucklens.llm.queries import SOURCE_WEIGHTS
from rucklens.llm.tables import DOCUMENT_COLUMNS


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the document labels and drop texts that match no language.

    Null texts and texts with no letters are dropped. Unlabelled documents can still be kept.
    """
    classified = identify_languages(docs, train_identifier(docs))
    return classified.filter("NOT rejected").select(*DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line chunks, recompute ``n_chars`` and drop documents that lose every line."""
    cleaned = remove_repeated_chunks(docs).filter(
        "n_lines = 0 OR n_lines_removed < n_lines"
    )
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return jaccard_join(docs.select(*DOCUMENT_COLUMNS)).one_per_class()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    flagged = find_contamination(docs, tables.read_benchmark(spark, sf_dir))
    return flagged.filter("NOT contaminated").select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weight. ``copy`` is the 1-based copy index."""
    mixed = explode_copies(assign_copies(docs, cyclic_weights(SOURCE_WEIGHTS)))
    return mixed.select(*DOCUMENT_COLUMNS, "copy")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet."""
    docs = tables.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir), name)
    return docs
