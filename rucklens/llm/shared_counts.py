"""Aggregate counts across a corpus and return to each requester the global totals for its keys.

A requester (the ``asker`` column) sends each distinct 64-bit key once, with its local count, to the
shard that owns the key's range. Shards sum the counts and respond in request order (following
Brants et al., 2007). A hot key therefore puts no more load on its shard than any other key shared
by all requesters. Keys and counts are shuffled as compressed arrays, and responses omit the keys.

The numbers of requesters and shards both grow with the corpus, so all-to-all messages would shrink
to single keys. Fan-out is therefore capped. When the cap is too low to reach every shard, *relays*
merge many requesters' requests for a wide key range and forward them under their own id.
"""

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REQUESTS_SCHEMA = "asker long, shard long, keys binary, counts binary"
_RESPONSES_SCHEMA = "asker long, shard long, counts binary, tokens long, distinct long"


class Routing(NamedTuple):
    """A routing tree with ``hops`` levels, each splitting a key range into ``width`` subranges."""

    width: int
    hops: int

    @classmethod
    def reaching(cls, n_shards: int, max_fanout: int) -> "Routing":
        """Cover at least ``n_shards`` shards with the fewest hops, then the smallest fan-out."""
        hops = 1
        while max_fanout**hops < n_shards:
            hops += 1
        return cls(ceil(n_shards ** (1 / hops)), hops)


def build_requests(
    requester: int, keys: np.ndarray, counts: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Range-partition sorted ``keys`` into ``n_shards``, with one request per non-empty shard."""
    shards, starts = np.unique(
        (keys >> 32) * np.uint64(n_shards) >> 32, return_index=True
    )
    return pa.record_batch(
        {
            "asker": np.full(len(shards), requester),
            "shard": shards.astype(np.int64),
            "keys": list(map(_compress, np.split(keys, starts[1:]))),
            "counts": list(map(_compress, np.split(counts, starts[1:]))),
        }
    )


def resolve_requests(requests: DataFrame, routing: Routing, hop: int = 1) -> DataFrame:
    """Return one response per request. ``requests`` must be built for ``routing.width`` shards.

    Summed over all responses, ``tokens`` is the total count and ``distinct`` is the number of keys
    with a nonzero count.
    """
    if hop == routing.hops:
        return requests.groupBy("shard").applyInArrow(
            _aggregate_requests, _RESPONSES_SCHEMA
        )

    def forward(group: pa.Table) -> pa.Table:
        merged = _MergedRequests(group)
        n_shards = routing.width ** (hop + 1)
        return pa.table(
            build_requests(
                group["relay"][0].as_py(), merged.keys, merged.counts, n_shards
            )
        )

    relay = F.pmod(F.xxhash64("asker"), F.lit(routing.width ** (routing.hops - hop)))
    grouped = requests.withColumn("relay", relay).groupBy("relay", "shard")
    responses = resolve_requests(
        grouped.applyInArrow(forward, REQUESTS_SCHEMA), routing, hop + 1
    )
    keyed_responses = responses.withColumn(
        "asked_for", F.expr(f"shard div {routing.width}")
    )
    cogrouped = grouped.cogroup(keyed_responses.groupBy("asker", "asked_for"))
    return cogrouped.applyInArrow(_route_responses, _RESPONSES_SCHEMA)


def totals_from_responses(answers: pa.Table) -> np.ndarray:
    """Combine all of one requester's responses into an array of totals in sorted key order."""
    return np.concatenate(
        [_decompress(part) for part in answers.sort_by("shard")["counts"]]
    )


class _MergedRequests:
    """A group of requests merged into distinct sorted ``keys`` and summed ``counts``."""

    def __init__(self, requests: pa.Table) -> None:
        request_keys = [_decompress(keys) for keys in requests["keys"]]
        request_counts = np.concatenate(
            [_decompress(counts) for counts in requests["counts"]]
        )
        self.keys, self._rank = np.unique(
            np.concatenate(request_keys), return_inverse=True
        )
        self.counts = np.zeros(len(self.keys), np.uint64)
        np.add.at(self.counts, self._rank, request_counts)
        self._requests = requests
        self._ends = np.cumsum([len(keys) for keys in request_keys])

    def answers(self, totals: np.ndarray, stats: Sequence[int]) -> pa.Table:
        """Build one response per request from the per-key ``totals``.

        Only the first response carries ``stats``, the token and distinct key counts.
        """
        is_first = np.arange(len(self._requests)) == 0
        return pa.table(
            {
                "asker": self._requests["asker"],
                "shard": self._requests["shard"],
                "counts": list(
                    map(_compress, np.split(totals[self._rank], self._ends[:-1]))
                ),
                "tokens": is_first * int(stats[0]),
                "distinct": is_first * int(stats[1]),
            }
        )


def _aggregate_requests(requests: pa.Table) -> pa.Table:
    merged = _MergedRequests(requests)
    return merged.answers(
        merged.counts, [merged.counts.sum(), np.count_nonzero(merged.counts)]
    )


def _route_responses(requests: pa.Table, answers: pa.Table) -> pa.Table:
    stats = [answers[name].to_numpy().sum() for name in ("tokens", "distinct")]
    return _MergedRequests(requests).answers(totals_from_responses(answers), stats)


def _compress(numbers: np.ndarray) -> bytes:
    """Compress 64-bit integers by byte plane, since sorted or small values share high bytes."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _decompress(compressed: pa.BinaryScalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed.as_py()), np.uint8).reshape(
        8, -1
    )
    return planes.T.copy().view(np.uint64).ravel()
