"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rucklens.toolkit.joins import join_skewed_to_aggregate
from rucklens.toolkit.scratch import materialize

_MAX_DOC_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Keep hot-key splits smaller than an average partition, since several may hash to the same one.
_SPLITS_PER_PARTITION = 4


def text_or_empty(name: str = "text") -> Column:
    """Return the column ``name`` as a string, replacing nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def document_key() -> Column:
    """Return a document's join and sort key, which tolerates null or duplicate ids."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        F.coalesce(doc_id, F.lit(_MAX_DOC_ID)).alias("id"),
        F.xxhash64(doc_id, text_or_empty()).alias("tag"),
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a column, evaluating the struct once."""
    name = unique_column_name(df, "record")
    df = df.withColumn(name, struct_col)
    fields = df.schema[name].dataType.names
    return df.withColumns({field: F.col(name)[field] for field in fields}).drop(name)


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Mark ``df`` as the build side of a shuffle hash join.

    Use this for a join side that is much smaller than the corpus but grows with it. It is never
    broadcast, whatever its estimated size, and the texts on the other side are not sorted.
    """
    return df.hint("shuffle_hash")


def join_results(
    docs: DataFrame,
    key: Column,
    results: DataFrame,
    build_output: Callable[[Column], Column],
) -> DataFrame:
    """Left-join ``results`` to ``docs`` and add the fields of ``build_output(result)`` as columns.

    ``results`` must be unique on its ``key`` column. ``result`` is a struct of the matching row's
    other columns, or null for an unmatched document.
    """
    key_col = unique_column_name(docs, "key")
    result_col = unique_column_name(docs, "found")
    packed = results.select(
        F.col("key").alias(key_col),
        F.struct(*results.drop("key").columns).alias(result_col),
    )
    joined = join_skewed_to_aggregate(
        docs.withColumn(key_col, key), packed, [key_col], "left"
    )
    return with_struct_fields(joined, build_output(F.col(result_col))).drop(
        key_col, result_col
    )


def join_skewed_results(
    docs: DataFrame,
    key: Column,
    results: DataFrame,
    build_output: Callable[[Column], Column],
) -> DataFrame:
    """Join like :func:`join_results`, using salting to handle an arbitrarily skewed ``key``.

    ``results`` must be materialized and include a ``documents`` count per key. Hot keys are salted
    by ``doc_id`` into evenly sized splits. Only the list of hot keys is broadcast, and there are
    fewer than four of them per shuffle partition regardless of corpus size.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_docs = results.agg(F.zeroifnull(F.sum("documents"))).first()[0]
    n_splits = F.ceil(
        F.col("documents") / (1 + total_docs // (_SPLITS_PER_PARTITION * n_partitions))
    )

    def add_salt(base_key: Column, salt: Column) -> Column:
        return F.struct(base_key.alias("own"), salt.alias("salt"))

    key_col = unique_column_name(docs, "shared")
    splits_col = unique_column_name(docs, "pieces")
    hot_keys = results.filter(n_splits > 1).select(
        F.col("key").alias(key_col), n_splits.alias(splits_col)
    )
    docs_with_splits = docs.withColumn(key_col, key).join(
        F.broadcast(hot_keys), key_col, "left"
    )
    salted_key = add_salt(
        F.col(key_col), F.zeroifnull(F.pmod(F.xxhash64("doc_id"), splits_col))
    )
    salted_results = results.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_splits - 1))
    )
    salted_results = salted_results.withColumn(
        "key", add_salt(F.col("key"), F.col("salt"))
    ).drop("salt")
    return join_results(
        docs_with_splits, salted_key, hint_shuffle_join(salted_results), build_output
    ).drop(key_col, splits_col)


def checkpoint(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared storage, clean up its shuffle files and return the stored copy.

    Without cleanup, corpus-sized shuffle files stay on the executors until garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
