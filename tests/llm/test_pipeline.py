"""Tests for the corpus pipeline and named queries on the provided documents."""

from collections import Counter
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rucklens.llm import queries, tables
from rucklens.llm.frames import checkpoint
from tests.llm.support import generate_text
from tests.support.compare import collect_records


@pytest.fixture(scope="module")
def planted_dir(given_dir, tmp_path_factory):
    """Return a directory with the provided documents plus synthetic ones for each stage."""
    rng = Random(1)
    data_dir = tmp_path_factory.mktemp("planted")
    docs = pq.read_table(f"{given_dir}/documents.parquet")
    benchmark = pq.read_table(f"{given_dir}/benchmark.parquet")
    english_words = " ".join(
        row["text"] for row in docs.to_pylist() if row["lang"] == "en"
    ).split()
    block = "\n".join(" ".join(rng.choices(english_words, k=12)) for _ in range(20))
    line, other_line = (" ".join(rng.choices(english_words, k=300)) for _ in range(2))
    leaked_text = max(
        benchmark["text"].to_pylist(), key=lambda text: text.count(" the ")
    )
    synthetic_texts = {
        -9: generate_text(rng, 80, "жзиклмно"),
        -8: None,
        -7: block,
        -6: f"{other_line}\n{block}",
        -5: block,
        -4: line,
        -3: f"{line} the end",
        -2: " ".join([*rng.choices(english_words, k=200), leaked_text]),
    }
    new_rows = [
        {"doc_id": doc_id, "text": text, "source": "src0"}
        for doc_id, text in synthetic_texts.items()
    ]
    all_docs = pa.concat_tables(
        [docs, pa.Table.from_pylist(new_rows + new_rows[5:6], docs.schema)]
    )
    pq.write_table(all_docs, data_dir / "documents.parquet")
    pq.write_table(benchmark, data_dir / "benchmark.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, planted_dir):
    docs = tables.read_documents(spark, planted_dir)
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert tuple(docs.columns) == tables.DOCUMENT_COLUMNS
        docs = checkpoint(stage(spark, docs, planted_dir), name)
        outputs.append(collect_records(docs))
    synthetic_ids = [
        sorted(row["doc_id"] for row in output if row["doc_id"] < 0)
        for output in outputs
    ]
    assert synthetic_ids[:4] == [
        [-7, -6, -5, -4, -4, -3, -2],
        [-7, -6, -4, -4, -3, -2],
        [-7, -6, -4, -2],
        [-7, -6, -4],
    ]
    (deduplicated_doc,) = (row for row in outputs[1] if row["doc_id"] == -6)
    assert deduplicated_doc["text"].count("\n") < 10 and deduplicated_doc[
        "n_chars"
    ] == len(deduplicated_doc["text"])
    assert len(outputs[0]) > 995 and len(outputs[3]) > 850
    word_counts = [
        sum(len(row["text"].split()) for row in output) for output in outputs[3:]
    ]
    assert word_counts[1] == pytest.approx(word_counts[0], rel=0.1)

    # Sources are similar in size with a mean weight of 2.75, so sampling rates are about 1.8 and 0.4.
    copy_counts = Counter(row["doc_id"] for row in outputs[4])
    for source, expected_counts in [("src0", {1, 2}), ("src10", {0, 1})]:
        assert {
            copy_counts[row["doc_id"]] for row in outputs[3] if row["source"] == source
        } == expected_counts
    copy_keys = sorted((row["doc_id"], row["copy"]) for row in outputs[4])
    assert copy_keys == sorted(
        (doc_id, n + 1) for doc_id, count in copy_counts.items() for n in range(count)
    )


def test_pipeline_handles_empty_corpus(spark, given_dir, tmp_path):
    for name in ("documents.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_schema(f"{given_dir}/{name}").empty_table(), tmp_path / name
        )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query",
    [
        queries.line_dedup,
        queries.substring_dedup,
        queries.near_duplicate_classes,
        queries.benchmark_contamination,
        queries.source_mix,
        queries.language_model_scores,
    ],
)
def test_named_query_returns_one_row_per_document(spark, given_dir, query):
    doc_ids = pq.read_table(f"{given_dir}/documents.parquet")["doc_id"].to_pylist()
    assert sorted(
        row["doc_id"] for row in collect_records(query(spark, given_dir))
    ) == sorted(doc_ids)
