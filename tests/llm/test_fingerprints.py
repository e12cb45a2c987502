"""Test quartile digests and the distance between them."""

from random import Random

from pyspark.sql import functions as F

from rucklens.llm.fingerprints import (
    MAX_DISTANCE,
    digest_distance,
    fingerprint,
    digest_similarity,
    with_fingerprints,
)
from tests.llm.support import make_corpus, collect_by_doc_id, generate_text, table

PAIR_SCHEMA = "doc_id long, one string, other string"


def unpack_quartiles(digest):
    return [byte >> shift & 3 for byte in digest[4:] for shift in (6, 4, 2, 0)]


def reference_difference(left, right):
    deltas = [abs(a - b) for a, b in zip(left[1:4], right[1:4])]
    header = (left[0] != right[0]) + sum(
        1 + 12 * (delta - 1) for delta in deltas if delta
    )
    body = sum(
        (0, 1, 2, 6)[abs(a - b)]
        for a, b in zip(unpack_quartiles(left), unpack_quartiles(right))
    )
    return min(header + body, MAX_DISTANCE)


def test_distance_matches_reference_and_is_bounded(spark):
    rng = Random(1)
    digests = [bytes(rng.choices(range(4), k=4)) + rng.randbytes(64) for _ in range(30)]
    pairs = [
        *zip(digests, digests[1:]),
        (digests[0], digests[0]),
        (bytes(68), b"\xff" * 68),
    ]
    pairs_df = table(
        spark, PAIR_SCHEMA, [(n, a.hex(), b.hex()) for n, (a, b) in enumerate(pairs)]
    )
    distances = collect_by_doc_id(
        pairs_df.withColumn("gap", digest_distance(F.col("one"), F.col("other"))), "gap"
    )
    assert distances == [reference_difference(*pair) for pair in pairs]
    assert distances[-2:] == [0, MAX_DISTANCE]


def test_digest_is_independent_of_other_rows(spark):
    text = generate_text(Random(2), 30_000)
    digests = collect_by_doc_id(
        with_fingerprints(
            make_corpus(spark, ["ab", text, "ab", "ba", text, "", None]).coalesce(1)
        ),
        "fingerprint",
    )
    assert digests[0] == digests[2] != digests[3] and digests[1] == digests[4]
    assert digests[5] == digests[6] == "0" * 136
    codes = unpack_quartiles(bytes.fromhex(digests[1]))
    assert all(60 <= codes.count(code) <= 68 for code in range(4))


def test_similarity_decreases_as_more_text_is_replaced(spark):
    rng = Random(3)
    text = generate_text(rng, 400)[:3000]
    replacement = generate_text(rng, 400)[:3000]
    edits = [
        (size, text, text[: 3000 - size] + replacement[:size])
        for size in (0, 30, 300, 1200, 3000)
    ]
    similarity = digest_similarity(
        fingerprint(F.col("one")), fingerprint(F.col("other"))
    )
    scores = collect_by_doc_id(
        table(spark, PAIR_SCHEMA, edits).withColumn("near", similarity), "near"
    )
    assert scores == sorted(set(scores), reverse=True)
    assert scores[0] == 1 and scores[1] > 0.9 and 0 <= scores[-1] < 0.7
