"""Score documents with an unpruned word n-gram model trained on the corpus itself.

The model grows with the corpus, so it stays distributed. Documents are packed into batches. Each
batch contributes the counts of its distinct n-grams and receives their corpus-wide totals through
:mod:`rucklens.llm.shared_counts`. It then builds the part of the backoff automaton reachable from
its texts and uses it to score them.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rucklens.llm import arrays
from rucklens.llm.backoff_automaton import (
    CROSS_BOUNDARY_KEY,
    Automaton,
    Smoothing,
    TokenTotals,
    ngram_keys,
    token_stream,
)
from rucklens.llm.frames import checkpoint
from rucklens.llm.shared_counts import (
    REQUESTS_SCHEMA,
    Routing,
    resolve_requests,
    build_requests,
    totals_from_responses,
)
from rucklens.toolkit.combine import union_all

_SCORES_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)

# Approximate bytes of text per token, used only to size the shards.
_BYTES_PER_TOKEN = 6


def score_documents(
    docs: DataFrame,
    learn_from: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    batch_bytes: int = 4 << 20,
    shard_keys: int = 1_000_000,
    fan_out: int = 4096,
) -> DataFrame:
    """Train on the rows where ``learn_from`` is true, and score every row.

    Texts are tokenized on ASCII whitespace, with A to Z lowercased and an end-of-text token
    appended; a null or empty text has only that token. Duplicate rows are counted each time they
    occur. N-grams are identified by 64-bit hashes. Adds:

    * ``learned``: whether the row was used for training;
    * ``n_tokens`` and ``n_known``: the text's total and in-vocabulary token counts;
    * ``train_tokens``: the total number of training tokens;
    * ``base_score``: the text's log10 probability under the model's unigram level;
    * ``score``: its log10 probability under the full model.

    Other columns are preserved unless an output column has the same name. All scores are 0 if there
    are no training rows, and empty input yields empty output.

    ``batch_bytes`` and ``shard_keys`` bound task memory, and ``fan_out`` bounds the number of
    messages each batch sends. They do not affect the result.
    """
    scores_schema = StructType.fromDDL(_SCORES_SCHEMA)
    input_df = docs.withColumn("learned", F.coalesce(learn_from, F.lit(False))).drop(
        *scores_schema.names
    )
    # Wrap the columns in a struct because mapInArrow cannot resolve names that contain a dot.
    records = input_df.select(F.struct("*").alias("record"))
    packed = records.mapInArrow(
        partial(_pack_batches, batch_bytes), "rows binary, bytes long"
    )
    batches = checkpoint(
        packed.withColumn("batch", F.monotonically_increasing_id()), "batches"
    )
    text_bytes = batches.agg(F.zeroifnull(F.sum("bytes"))).first()[0]
    routing = Routing.reaching(
        1 + text_bytes // _BYTES_PER_TOKEN // shard_keys, fan_out
    )

    responses = [
        _corpus_counts(batches, length, routing) for length in range(1, order + 1)
    ]
    totals = TokenTotals(
        *responses[0]
        .agg(*(F.zeroifnull(F.sum(field)) for field in TokenTotals._fields))
        .first()
    )
    counts = union_all(responses).select("asker", "length", "shard", "counts")

    def score_group(batch: pa.Table, batch_responses: pa.Table) -> pa.Table:
        return _score_batch(batch, batch_responses, order, totals, smoothing)

    cogrouped = batches.groupBy("batch").cogroup(counts.groupBy("asker"))
    return cogrouped.applyInArrow(
        score_group, StructType([*input_df.schema, *scores_schema]).toNullable()
    )


def _corpus_counts(batches: DataFrame, length: int, routing: Routing) -> DataFrame:
    """Return responses with the corpus-wide counts of each batch's n-grams of the given length."""
    requests = batches.mapInArrow(
        partial(_request_counts, length, routing), REQUESTS_SCHEMA
    )
    responses = checkpoint(resolve_requests(requests, routing), "ngram-counts")
    return responses.withColumn("length", F.lit(length))


def _pack_batches(
    budget: int, arriving: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    write_options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for records in arriving:
        rows = pa.RecordBatch.from_struct_array(records["record"])
        sizes = np.diff(arrays.utf8_bytes(_texts(rows))[1]) + _BYTES_PER_TOKEN
        for row_slice in arrays.batch_slices(sizes, budget):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=write_options) as writer:
                writer.write(rows[row_slice])
            packed = {
                "rows": [sink.getvalue().to_pybytes()],
                "bytes": [sizes[row_slice].sum()],
            }
            yield pa.record_batch(packed)


def _request_counts(
    length: int, routing: Routing, arriving: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batches in arriving:
        for batch_id, payload in zip(batches["batch"].to_pylist(), batches["rows"]):
            yield build_requests(
                batch_id,
                *_local_counts(_deserialize_batch(payload), length),
                routing.width,
            )


def _local_counts(rows: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's sorted distinct n-gram keys and their counts in its training rows."""
    stream, offsets = token_stream(_texts(rows))
    *_, keys = ngram_keys(stream, length)
    is_training = np.repeat(
        rows["learned"].to_numpy(zero_copy_only=False), np.diff(offsets)
    )
    is_excluded = np.concatenate([[True], ~is_training]) | (keys == CROSS_BOUNDARY_KEY)
    unique_keys, counts = np.unique(keys, return_counts=True)
    np.subtract.at(counts, np.searchsorted(unique_keys, np.sort(keys[is_excluded])), 1)
    return unique_keys, counts


def _score_batch(
    batch: pa.Table,
    responses: pa.Table,
    order: int,
    totals: TokenTotals,
    smoothing: Smoothing,
) -> pa.Table:
    rows = _deserialize_batch(batch["rows"][0])
    lengths = responses["length"].to_numpy()
    counts = [
        totals_from_responses(responses.filter(lengths == length))
        for length in range(1, order + 1)
    ]
    stream, offsets = token_stream(_texts(rows))
    automaton = Automaton.build(stream, counts, totals, smoothing)
    unigram_scores, is_known = automaton.from_root(stream[1:])
    scores = {
        "n_tokens": np.diff(offsets),
        "n_known": arrays.segment_sums(is_known, offsets),
        "train_tokens": np.full(len(rows), totals.tokens),
        "base_score": arrays.segment_sums(unigram_scores, offsets),
        "score": arrays.segment_sums(automaton.traverse(stream), offsets),
    }
    return pa.table([*rows.columns, *scores.values()], [*rows.column_names, *scores])


def _texts(rows: pa.RecordBatch) -> pa.Array:
    return rows["text"].cast(pa.string()).fill_null("")


def _deserialize_batch(payload: pa.BinaryScalar) -> pa.RecordBatch:
    read_options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_py(), options=read_options).read_next_batch()
