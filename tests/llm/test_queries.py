"""Tests for each query on the sample corpus against its SQL spec, brute force or held-out labels."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, collect_by_key
from tests.llm import brute_force
from tests.llm.samples import TABLE_SCHEMAS, make_documents, generate_text, write_corpus
from tillwatch.llm import queries
from tillwatch.specs import build_spec_sql


def read_sample_column(sample_dir, table_name, column_name):
    """Return a column of a sample table, ordered by the table's zero-based ID."""
    table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0])[column_name].to_pylist()


def collect_query_rows(query, spark, sample_dir):
    return sorted(map(tuple, query(spark, sample_dir).collect()))


@pytest.mark.parametrize("query", [queries.archived_pages, queries.benchmark_overlap])
def test_query_matches_sql_spec(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(build_spec_sql(query.__name__)))
    assert_same_rows(query(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "query, table, label, answer, fold, folds, least",
    [
        (queries.quality_scores, "labels", "quality", "predicted", 2, 4, 0.97),
        (queries.toxicity_scores, "labels", "toxic", "predicted", 1, 3, 0.93),
        (queries.document_languages, "documents", "lang", "lang_pred", 2, 4, 0.98),
    ],
)
def test_held_out_accuracy_exceeds_threshold(
    spark, sample_dir, query, table, label, answer, fold, folds, least
):
    rows = collect_by_key(query(spark, sample_dir), "doc_id")
    assert sorted(rows) == read_sample_column(sample_dir, "documents", "doc_id")
    for doc_id, row in rows.items():
        assert row["held_out"] == (zlib.crc32(b"%d" % doc_id) % folds == fold)
        assert 0 <= row["score"] <= 1
    ground_truth = zip(
        read_sample_column(sample_dir, table, "doc_id"),
        read_sample_column(sample_dir, table, label),
    )
    assert (
        np.mean(
            [
                rows[n][answer] == value
                for n, value in ground_truth
                if rows[n]["held_out"]
            ]
        )
        > least
    )


def test_repeated_passages_match_brute_force(spark, sample_dir):
    rows = list(enumerate(read_sample_column(sample_dir, "documents", "text")))
    expected = brute_force.brute_force_remove_repeats(rows, 400)
    assert collect_query_rows(queries.repeated_passages, spark, sample_dir) == sorted(
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in expected
    )


def test_repeated_passage_threshold_counts_bytes_not_words(spark, tmp_path):
    syllables = ["ka", "lo", "mi", "ne", "su"]
    at_limit, below_limit, unique_text = (
        generate_text(size, 200, syllables)[:size] for size in (400, 399, 500)
    )
    assert (
        len(at_limit.encode()) == 400
        and len(below_limit.encode()) == 399
        and len(below_limit.split()) > 50
    )
    texts = [
        f"1{at_limit}1",
        f"2{at_limit}2",
        f"3{below_limit}3",
        f"4{below_limit}4",
        unique_text,
    ]
    make_documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = [
        row[1:4]
        for row in collect_query_rows(queries.repeated_passages, spark, str(tmp_path))
    ]
    assert actual == [
        (402, 400, 1),
        (402, 400, 1),
        (401, 0, 0),
        (401, 0, 0),
        (500, 0, 0),
    ]


def test_similar_documents_match_brute_force(spark, sample_dir):
    expected = brute_force.brute_force_text_components(
        read_sample_column(sample_dir, "documents", "text")
    )
    assert collect_query_rows(queries.similar_documents, spark, sample_dir) == expected


def test_embedding_duplicates_match_brute_force(spark, sample_dir):
    columns = (
        np.array(read_sample_column(sample_dir, "embeddings", name))
        for name in ("embedding", "label")
    )
    expected = brute_force.brute_force_vector_components(*columns)
    assert (
        collect_query_rows(queries.embedding_duplicates, spark, sample_dir) == expected
    )


def test_secret_findings_match_reference_regexes(spark, sample_dir):
    texts = read_sample_column(sample_dir, "documents", "text")
    for row, text in zip(
        collect_query_rows(queries.secret_findings, spark, sample_dir),
        texts,
        strict=True,
    ):
        serialised_spans = ",".join(
            ":".join(map(str, span)) for span in brute_force.find_secrets_by_regex(text)
        )
        counts = map(serialised_spans.count, ("assign", "access", "hex"))
        assert row[1:5] == (
            *counts,
            hashlib.sha256(serialised_spans.encode()).hexdigest(),
        )


def test_packed_documents_use_minimum_number_of_sequences(spark, sample_dir):
    chunks = queries.packed_documents(spark, sample_dir).collect()
    sequence_lengths = {}
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths.get(chunk.sequence_id, 0)
        sequence_lengths[chunk.sequence_id] = chunk.offset + chunk.length
    assert max(sequence_lengths.values()) == 2048 and len(sequence_lengths) == -(
        -sum(sequence_lengths.values()) // 2048
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_scores,
        queries.document_languages,
        queries.toxicity_scores,
        queries.benchmark_overlap,
        queries.secret_findings,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(spark, tmp_path)).collect() == []
