"""Reference implementations of the corpus queries in DuckDB SQL.

These compare shingles and tokens as strings, with no hashing, sketching or candidate generation, so
they are only suitable for small tables. They assume that ``doc_id`` and ``item_id`` are unique.
"""

#: Reference query for :func:`rucklens.llm.queries.near_duplicate_classes`.
NEAR_DUPLICATE_CLUSTERS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words FROM documents
), shingled AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[n : n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))
    ]) AS shingles
    FROM worded WHERE len(words) > 0
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled
), links AS MATERIALIZED (
    SELECT own.doc_id, other.doc_id AS other_id
    FROM postings own JOIN postings other USING (shingle)
    WHERE own.doc_id != other.doc_id
    GROUP BY own.doc_id, other.doc_id, own.size, other.size
    HAVING count(*) / (own.size + other.size - count(*)) >= 0.8
), reached (doc_id, lower_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT other_id, lower_id FROM reached JOIN links USING (doc_id) WHERE lower_id < other_id
)
SELECT doc_id, min(lower_id) AS class_id,
       (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached GROUP BY doc_id
"""

#: One row per entry of ``matches`` in :func:`rucklens.llm.queries.benchmark_contamination`.
CONTAINED_ITEMS_SQL = r"""
WITH texts AS (
    SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM texts
), shingled AS (
    SELECT doc_id, item_id, list_distinct([
        array_to_string(words[n : n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))
    ]) AS shingles
    FROM worded WHERE len(words) > 0
), postings AS (
    SELECT doc_id, item_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled
)
SELECT doc.doc_id, item.item_id, count(*) / item.size AS containment
FROM postings doc JOIN postings item USING (shingle)
WHERE doc.doc_id IS NOT NULL AND item.item_id IS NOT NULL
GROUP BY doc.doc_id, item.item_id, item.size
HAVING containment >= 0.8
"""

#: The columns of :func:`rucklens.llm.queries.source_mix` that do not depend on sampling. A source is
#: capped if its share of the word budget left by sources with a lower cap/weight reaches its cap.
SOURCE_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size, 3 * sum(size)::DOUBLE AS cap,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT *, (sum(source_size) OVER () - sum(cap) OVER so_far + cap)
              / (sum(weight) OVER () - sum(weight) OVER so_far + weight) AS level
    FROM sources
    WINDOW so_far AS (ORDER BY cap / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size, least(cap, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN levels ON sized.source IS NOT DISTINCT FROM levels.source
"""
