"""Test all operators on nulls, long texts, duplicates, column name conflicts and empty input."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest
from pyspark.sql import functions as F

from rucklens.llm.decontamination import find_contamination
from rucklens.llm.fingerprints import with_fingerprints
from rucklens.llm.html_extraction import extract_main_text, train_content_model
from rucklens.llm.jaccard_join import jaccard_join
from rucklens.llm.language_id import identify_languages, train_identifier
from rucklens.llm.line_chunks import remove_repeated_chunks
from rucklens.llm.lm_scoring import score_documents
from rucklens.llm.mixing import assign_copies, cyclic_weights
from rucklens.llm.pii import detect_pii, train_span_classifier
from rucklens.llm.sentence_spans import remove_repeated_spans
from tests.llm.support import generate_text, table
from tests.support.compare import collect_records

# Names that the operators use internally for temporary columns.
CONFLICTING_COLUMN_NAMES = """key found record hash tile node digest batch rows bytes shard span chunks item weight
    count draw proposed verdict id a.b""".split()


def main_text(docs):
    pages_df = docs.withColumns({"html": F.col("text"), "main_text": F.col("text")})
    return extract_main_text(
        pages_df, train_content_model(pages_df.filter("doc_id != 6"))
    )


def personal_data(docs):
    null_spans = F.lit(None).cast("array<struct<kind: string, start: int, end: int>>")
    return detect_pii(docs, train_span_classifier(docs.withColumn("spans", null_spans)))


OPERATORS = {
    "line chunks": remove_repeated_chunks,
    "main text": main_text,
    "mixing": lambda docs: assign_copies(docs, cyclic_weights((5, 2, 1))),
    "jaccard join": lambda docs: jaccard_join(docs).with_classes(),
    "personal data": personal_data,
    "scoring": lambda docs: score_documents(docs, F.col("doc_id") > 1),
    "fingerprints": with_fingerprints,
    "sentence spans": remove_repeated_spans,
    "languages": lambda docs: identify_languages(docs, train_identifier(docs)),
    "contamination": lambda docs: find_contamination(
        docs, docs.filter("doc_id != 6").withColumn("item_id", F.col("doc_id"))
    ),
}


def make_edge_case_rows():
    rng = Random(1)
    typical_text = "\n".join(f"{generate_text(rng, 9)}." for _ in range(8))
    long_text = (
        "\n".join(f"{generate_text(rng, 9)}." for _ in range(12_000)) + "x" * 200_000
    )
    texts = [
        (None, None),
        (None, typical_text),
        (1, ""),
        (2, " \n"),
        (3, typical_text),
        (3, typical_text),
        (3, "tie"),
    ]
    texts += [(-(2**63), "\x00 😀"), (2**63 - 1, typical_text), (6, long_text)]
    return [
        (doc_id, text, *[None if doc_id is None else "a"] * 2) for doc_id, text in texts
    ]


@pytest.fixture(scope="module")
def results(spark):
    def run_operator(operator, input_rows):
        schema = "doc_id long, text string, lang string, source string"
        docs = table(spark.newSession(), schema, input_rows)
        return collect_records(
            operator(
                docs.withColumns(
                    {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
                )
            )
        )

    with ThreadPoolExecutor(5) as pool:
        yield {
            (name, bool(input_rows)): pool.submit(run_operator, operator, input_rows)
            for input_rows in (make_edge_case_rows(), [])
            for name, operator in OPERATORS.items()
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_edge_case_rows_and_passthrough_columns(results, name):
    actual = results[name, True].result()
    assert Counter(row["doc_id"] for row in actual) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    assert all(
        row[column] == column for row in actual for column in CONFLICTING_COLUMN_NAMES
    )
    duplicate_counts = Counter(str(row) for row in actual if row["doc_id"] == 3)
    assert max(duplicate_counts.values()) >= 2


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(results, name):
    assert results[name, False].result() == []
