"""Benchmark decontamination: finding short test items inside long documents.

An item's *containment* in a document is the fraction of its shingles that occur in the document.
Their Jaccard similarity is tiny even at full containment, so signatures are not compared.
Instead an item's MinHash sketch, its smallest shingle hashes, is looked up in the documents.

Items are partitioned by size, as in LSH Ensemble (Zhu et al., 2016). Each partition uses the
shortest sketch that guarantees no false negatives for its largest item: one that is longer than
the number of shingles a match may be missing. Candidates are verified against the actual shingles.

Items often share an instruction or a template. These frequent shingles are ranked last for the
sketch, so a document that only quotes the template is not paired with all those items.

Only the texts of potential candidates are shuffled. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rucklens.llm.frames import checkpoint, document_key, let, text_or_empty
from rucklens.llm.rare_findings import join_sparse_results
from rucklens.toolkit.joins import join_skewed_to_aggregate

_WORD_PATTERN = r"[a-z0-9\p{L}\p{M}\p{N}]+"

# Minimum sketch hits per candidate, so that a single common phrase does not produce a candidate.
_MIN_HITS = 3

# Floating-point tolerance that keeps 0.8 * 35 from rounding up past 28.
_EPSILON = 1e-9


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    max_broadcast_rows: int = 2_000_000,
) -> DataFrame:
    """Add ``matches``, the items with containment >= ``threshold``, and a ``contaminated`` flag.

    ``items`` has ``item_id`` and ``text``. ``matches`` is a sorted array of structs of ``item_id``
    and ``containment``. Words are lowercased runs of letters and digits, so punctuation and
    formatting are ignored. A text shorter than ``shingle_words`` forms a single shingle, and
    matches only a text with exactly the same words. Null texts and texts without words never match.
    Duplicate items count once, duplicate documents get the same result, and ids may be null. Empty
    ``items`` yields no matches; empty ``docs`` yields no rows. Input columns are preserved unless
    an output column has the same name.

    The index is broadcast if it has at most ``max_broadcast_rows`` rows (four numbers each).
    Otherwise a shuffle join is used, with the same result.
    """
    shingled = _shingle_items(items, shingle_words)
    index = checkpoint(_build_sketch_index(shingled, threshold), "item-sketches")
    if index.count() <= max_broadcast_rows:
        index = F.broadcast(index)
    candidates = (
        _find_candidate_pairs(docs, index, shingle_words)
        .join(shingled, "item")
        .groupBy("key")
        .agg(F.collect_list(F.struct("item_id", "shingles")).alias("items"))
    )

    def verify_matches(candidate: Column) -> Column:
        scores = F.when(
            candidate.isNotNull(),
            _containment_scores(candidate["items"], _shingles(shingle_words)),
        )
        matches = F.sort_array(
            F.filter(scores, lambda match: match["containment"] >= threshold)
        )
        return F.struct(F.coalesce(matches, F.array()).alias("matches"))

    checkpointed_candidates = checkpoint(candidates, "suspects")
    docs_with_matches = join_sparse_results(
        docs, document_key(), checkpointed_candidates, verify_matches
    )
    return docs_with_matches.withColumn("contaminated", F.size("matches") > 0)


def _tokenize() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD_PATTERN), 0)


def _ngram_count(words: Column, n: int) -> Column:
    return F.greatest(F.size(words) - n + 1, F.lit(1))


def _ngram_structs(words: Column, n: int) -> Column:
    """Return each word n-gram as a struct. Fewer than ``n`` words form one null-padded n-gram."""
    count = _ngram_count(words, n)
    return F.arrays_zip(*(F.slice(words, i + 1, count) for i in range(n)))


def _shingles(shingle_words: int) -> Column:
    """Return the shingles of ``text`` in order, as strings of space-separated words."""

    def join_words(ngram: Column) -> Column:
        return F.concat_ws(" ", *(ngram[str(i)] for i in range(shingle_words)))

    return F.transform(
        let(_tokenize(), lambda words: _ngram_structs(words, shingle_words)), join_words
    )


def _containment_scores(items: Column, doc_shingles: Column) -> Column:
    """Return each item's id and the fraction of its shingles found in ``doc_shingles``.

    The document is scanned once for all items, so the cost stays roughly linear in its length
    even if it contains an entire benchmark.
    """

    def score_item(item: Column, missing: Column) -> Column:
        shared = F.filter(
            item["shingles"], lambda shingle: ~_sorted_array_contains(shingle, missing)
        )
        containment = F.size(shared) / F.size(item["shingles"])
        return F.struct(
            item["item_id"].alias("item_id"), containment.alias("containment")
        )

    return let(
        F.sort_array(F.array_except(F.flatten(items["shingles"]), doc_shingles)),
        lambda missing: F.transform(items, lambda item: score_item(item, missing)),
    )


def _sorted_array_contains(value: Column, values: Column) -> Column:
    """Check whether the sorted array ``values`` contains ``value``, using binary search."""

    def advance(idx: Column, bit: Column) -> Column:
        next_idx = idx + F.pow(2, bit).cast("int")
        return F.when(F.get(values, next_idx) <= value, next_idx).otherwise(idx)

    bits = F.sequence(F.log2(F.size(values) + 1).cast("int"), F.lit(0))
    return F.get(values, F.aggregate(bits, F.lit(0), advance)).eqNullSafe(value)


def _shingle_items(items: DataFrame, shingle_words: int) -> DataFrame:
    """Return deduplicated items with their distinct ``shingles`` and a surrogate key, ``item``."""
    shingled = (
        items.select("item_id", "text")
        .distinct()
        .select("item_id", F.array_distinct(_shingles(shingle_words)).alias("shingles"))
        .withColumn("item", F.monotonically_increasing_id())
        .filter(F.size("shingles") > 0)
    )
    return checkpoint(shingled, "items")


def _build_sketch_index(shingled: DataFrame, threshold: float) -> DataFrame:
    """Return one row per sketch hash, with its item's minimum hit count and document size.

    Each size partition covers the range ``(2**(k - 1), 2**k]``.
    """

    def min_overlap(size: Column) -> Column:
        return F.ceil(size * threshold - _EPSILON)

    size = F.size("hashes")
    upper_bound = F.pow(2, F.ceil(F.log2(size)))
    sketch_size = F.least(
        size, (upper_bound - min_overlap(upper_bound) + _MIN_HITS).cast("int")
    )
    return _rank_hashes_by_frequency(shingled).select(
        "item",
        (sketch_size - (size - min_overlap(size))).alias("hits_needed"),
        min_overlap(F.floor(upper_bound / 2) + 1).alias("size_needed"),
        F.explode(F.slice("hashes", 1, sketch_size)).alias("hash"),
    )


def _rank_hashes_by_frequency(shingled: DataFrame) -> DataFrame:
    """Return each item's shingle ``hashes`` by ascending frequency across items, then by value."""
    hashes = F.transform("shingles", lambda shingle: F.xxhash64(F.split(shingle, " ")))
    postings = shingled.select("item", F.explode(hashes).alias("hash"))
    ranked = F.sort_array(F.collect_list(F.struct("count", "hash")))
    return (
        join_skewed_to_aggregate(postings, postings.groupBy("hash").count(), ["hash"])
        .groupBy("item")
        .agg(ranked["hash"].alias("hashes"))
    )


def _find_candidate_pairs(
    docs: DataFrame, index: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the (document ``key``, ``item``) pairs that have enough sketch hits."""
    words = F.col("words")
    ngram = F.array(*(str(i) for i in range(shingle_words)))
    return (
        docs.select(document_key().alias("key"), _tokenize().alias("words"))
        .withColumn("size", _ngram_count(words, shingle_words))
        .select("key", "size", F.inline(_ngram_structs(words, shingle_words)))
        .select("key", "size", F.xxhash64(ngram).alias("hash"))
        .join(index, "hash")
        .filter("size >= size_needed")
        .groupBy("key", "item", "hits_needed")
        .agg(F.size(F.collect_set("hash")).alias("hits"))
        .filter("hits >= hits_needed")
        .select("key", "item")
    )
