"""Self-join documents on the Jaccard similarity of their word n-grams.

1. Deduplicate documents to one *node* per distinct text, each with a MinHash signature.
2. Sort the nodes into the prefix tries of an LSH forest, dropping single-leaf subtrees.
3. Traverse the tries to generate candidate pairs, using only the signatures.
4. Shuffle only the candidates' texts and compute their exact similarity.
5. Group linked nodes into clusters (connected components).

The unit of work is a *tile*. A small subtree is one tile. A large one is split into blocks, and
each pair of blocks is a tile, so a large group of near duplicates is spread across executors
without losing links. Pairs are materialized only within tasks; links are shuffled as adjacency
lists.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rucklens.llm import arrays
from rucklens.llm.components import connected_components
from rucklens.llm.frames import (
    checkpoint,
    hint_shuffle_join,
    unique_column_name,
    text_or_empty,
    join_skewed_results,
)
from rucklens.llm.lsh_forest import LABEL_DIGITS, LshForest
from rucklens.toolkit.joins import join_skewed_to_aggregate

_TILE_BATCH_BYTES = 1 << 20
_CANDIDATES_SCHEMA = "tile long, node long, partners array<long>"
_LINKS_SCHEMA = "node long, hub long, linked_documents long, partners array<long>, similarities array<double>"


@dataclass(frozen=True)
class SimilarDocuments:
    """The result of :func:`jaccard_join`, available as clusters, deduplicated rows or pairs."""

    docs: DataFrame
    nodes: DataFrame
    links: DataFrame
    classes: DataFrame

    def with_classes(self) -> DataFrame:
        """Return the documents with ``class_id`` and ``n_links`` added.

        ``class_id`` identifies the row's cluster (connected component) by its minimum ``doc_id``,
        or is null if all its ids are null. ``n_links`` counts the other rows that meet the
        similarity threshold, including exact duplicates.
        """

        def build_record(cluster: Column) -> Column:
            n_links = F.zeroifnull(cluster["n_links"])
            doc_id = F.col("doc_id").cast("long")
            class_id = F.when(n_links > 0, cluster["class_id"]).otherwise(doc_id)
            return F.struct(class_id.alias("class_id"), n_links.alias("n_links"))

        return self._with(build_record)

    def one_per_class(self) -> DataFrame:
        """Deduplicate to the first row of each cluster, even if that row is itself duplicated."""
        cluster_col = unique_column_name(self.docs, "verdict")
        digest_col = unique_column_name(self.docs, "copy")
        clustered = self._with(lambda result: F.struct(result.alias(cluster_col)))
        cluster = F.col(cluster_col)
        is_singleton = F.zeroifnull(cluster["n_links"]) == 0
        is_first = (
            ~is_singleton
            & cluster["leads"]
            & F.col("doc_id").eqNullSafe(cluster["class_id"])
        )
        representatives = (
            clustered.filter(is_first)
            .withColumn(digest_col, _text_digest())
            .dropDuplicates([digest_col])
        )
        return (
            clustered.filter(is_singleton)
            .union(representatives.drop(digest_col))
            .drop(cluster_col)
        )

    def pairs(self) -> DataFrame:
        """Return ``doc_id``, ``other_id`` and ``similarity`` for each link between distinct texts.

        Each text is identified by the minimum id among its exact duplicates.
        """
        ids = self.nodes.select("node", "first_id")
        sorted_ids = F.array_sort(F.array("first_id", "partner_id"))
        return (
            self.links.select(
                "node", F.inline(F.arrays_zip("partners", "similarities"))
            )
            .join(ids, "node")
            .join(ids.toDF("partners", "partner_id"), "partners")
            .select(sorted_ids[0], sorted_ids[1], "similarities")
            .toDF("doc_id", "other_id", "similarity")
        )

    def _with(self, build_record: Callable[[Column], Column]) -> DataFrame:
        clusters = self.classes.withColumnsRenamed(
            {"digest": "key", "copies": "documents"}
        )
        return join_skewed_results(self.docs, _text_digest(), clusters, build_record)


def jaccard_join(
    docs: DataFrame,
    forest: LshForest = LshForest(),
    block_texts: int = 1024,
    block_shingles: int = 500_000,
) -> SimilarDocuments:
    """Link documents whose Jaccard similarity is at least ``forest.threshold``.

    Words are split on ASCII whitespace and lowercased. A text shorter than one shingle matches only
    texts with the same words. Null texts and texts without words are never linked. Repeated rows
    count as exact duplicates, null ids sort last, and ties on id are broken by text digest. Other
    columns are preserved unless an output column has the same name. Empty input yields no clusters.

    Each block is limited to roughly ``block_texts`` texts and ``block_shingles`` shingles. These
    limits bound task memory and do not affect the result.
    """
    nodes = checkpoint(_nodes(docs, forest), "signatures")
    leaves = _assign_leaves_to_tiles(
        nodes.filter("shingles > 0"), forest, block_texts, block_shingles
    )
    candidates = _map_tiles(
        leaves, "label", "signature", forest.propose, _CANDIDATES_SCHEMA
    )
    candidate_nodes = checkpoint(
        candidates.join(nodes.select("node", "digest", "first_id", "copies"), "node"),
        "candidates",
    )
    verified = _map_tiles(
        _join_texts(candidate_nodes, docs), "node", "text", forest.verify, _LINKS_SCHEMA
    )
    links = checkpoint(verified, "links")
    return SimilarDocuments(
        docs, nodes, links, checkpoint(_build_clusters(nodes, links), "classes")
    )


def _text_digest() -> Column:
    """Return the text's 128-bit MD5 digest as a column that Spark treats as non-nullable."""
    return F.coalesce(F.unhex(F.md5(text_or_empty())), F.lit(b""))


def _nodes(docs: DataFrame, forest: LshForest) -> DataFrame:
    """Return one row per distinct text. Node ids are stable only once the result is written."""
    signature_udf = arrays.batched_udf(forest.sign, "shingles long, signature binary")
    return (
        docs.select(
            "doc_id",
            _text_digest().alias("digest"),
            signature_udf(text_or_empty()).alias("signed"),
        )
        .groupBy("digest")
        .agg(
            F.min("doc_id").cast("long").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("signed").alias("signed"),
        )
        .select("digest", "first_id", "copies", "signed.*")
        .withColumn("node", F.monotonically_increasing_id())
    )


def _assign_leaves_to_tiles(
    nodes: DataFrame, forest: LshForest, block_texts: int, block_shingles: int
) -> DataFrame:
    """Return each leaf once per tile it belongs to, skipping single-leaf subtrees.

    A leaf's ``side`` is 1 or -1 in a two-block tile, and 0 in a single-block tile.
    """

    def label_prefix(n_digits: int) -> Column:
        return F.substring("signature", F.col("tree") * LABEL_DIGITS + 1, n_digits)

    leaves = nodes.withColumn(
        "tree", F.explode(F.lit(list(range(forest.trees))))
    ).select(
        F.xxhash64("tree", label_prefix(forest.prefix_lengths()[-1])).alias("subtree"),
        "tree",
        "node",
        "shingles",
    )
    n_blocks = F.ceil(
        F.greatest(F.count("*") / block_texts, F.sum("shingles") / block_shingles)
    )
    multi_leaf_subtrees = (
        leaves.groupBy("subtree")
        .agg(
            F.count("*").alias("size"), F.least(n_blocks, F.count("*")).alias("blocks")
        )
        .filter("size > 1")
    )
    subtrees_by_node = (
        join_skewed_to_aggregate(leaves, multi_leaf_subtrees, ["subtree"])
        .groupBy("node")
        .agg(F.collect_list(F.struct("subtree", "tree", "blocks")).alias("places"))
    )
    block = F.pmod(F.xxhash64("node"), "blocks")
    other_block = F.col("other")
    return (
        nodes.join(subtrees_by_node, "node")
        .select("node", "signature", F.inline("places"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.xxhash64(
                "subtree", F.least(block, other_block), F.greatest(block, other_block)
            ).alias("tile"),
            F.signum(block - other_block).cast("int").alias("side"),
            label_prefix(LABEL_DIGITS).alias("label"),
            "tree",
            "node",
            "signature",
        )
    )


def _join_texts(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each candidate to its text, read from the first of its exact duplicates."""
    join_key = F.struct(
        _text_digest().alias("digest"), F.col("doc_id").cast("long").alias("first_id")
    )
    candidate_keys = candidates.select(
        F.struct("digest", "first_id").alias("copy"), "node"
    ).distinct()
    texts = (
        docs.select(join_key.alias("copy"), text_or_empty().alias("text"))
        .join(hint_shuffle_join(candidate_keys), "copy")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    return texts.join(hint_shuffle_join(candidates), "node").select(
        "tile", "node", "copies", "partners", "text"
    )


def _build_clusters(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``class_id``, ``n_links`` and ``leads`` for each linked or duplicated text.

    ``leads`` marks the cluster representative. Duplicates of a text without words have no links,
    but are included because they can be a hot key.
    """
    roots = connected_components(links.select("node", F.col("hub").alias("other")))
    link_counts = links.groupBy("node").agg(F.sum("linked_documents").alias("reached"))
    n_links = F.when(
        F.col("shingles") > 0, F.col("copies") - 1 + F.zeroifnull("reached")
    )
    members = (
        nodes.join(roots.join(link_counts, "node"), "node", "left")
        .withColumn("n_links", F.zeroifnull(n_links))
        .filter("n_links > 0 OR copies > 1")
        .select(
            "digest",
            "first_id",
            "copies",
            "n_links",
            F.coalesce("root", "node").alias("root"),
        )
    )
    sort_key = F.struct(F.isnull("first_id"), "first_id", "digest")
    representatives = members.groupBy("root").agg(F.min(sort_key).alias("leader"))
    return join_skewed_to_aggregate(members, representatives, ["root"]).select(
        "digest",
        "copies",
        "n_links",
        F.col("leader.first_id").alias("class_id"),
        (F.col("leader.digest") == F.col("digest")).alias("leads"),
    )


def _map_tiles(
    df: DataFrame,
    sort_col: str,
    bulk: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles, with each tile sorted by ``sort_col``."""
    sorted_df = df.repartition("tile").sortWithinPartitions("tile", sort_col)
    rebatch = partial(_rebatch_by_tile, bulk)
    return sorted_df.mapInArrow(lambda batches: map(func, rebatch(batches)), schema)


def _rebatch_by_tile(
    bulk: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows on tile boundaries, with about 1 MB of the column ``bulk`` per batch."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        sizes = np.diff(arrays.utf8_bytes(batch[bulk])[1])
        for row_slice in arrays.batch_slices(sizes, _TILE_BATCH_BYTES):
            chunk = batch[row_slice]
            tiles = chunk["tile"].to_numpy()
            last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
            if (
                last_tile_start
                or buffered
                and buffered[-1]["tile"][-1].as_py() != tiles[0]
            ):
                yield pa.concat_batches([*buffered, chunk[:last_tile_start]])
                buffered = []
            buffered.append(chunk[last_tile_start:])
    if buffered:
        yield pa.concat_batches(buffered)
