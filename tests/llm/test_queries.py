"""Tests for the predefined queries and the corpus pipeline against the sample tables."""

import os
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pytest
import tokenizers

import corpus_pipeline
from cabclock.llm import queries, queries_sql
from cabclock.llm.tables import checkpoint
from tests.helpers import assert_rows_equal, read_arrow_table
from tests.llm.corpora import (
    collect_by_id,
    sha256_hex,
    create_documents_df,
    normalise_whitespace,
    with_clashing_columns,
    split_words,
)
from tests.llm.plain import (
    reference_jaccard_dedup,
    reference_tokenize,
    reference_ppm_scores,
    reference_byte_dedup,
)


def read_document_texts(data_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in read_arrow_table(data_dir, "documents").to_pylist()
    }


def fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copy_groups, queries_sql.EXACT_DUPLICATE_GROUPS),
        (queries.repeated_words_removed, queries_sql.REPEATED_WORDS_REMOVED),
    ],
    ids=["exact copies", "repeated words"],
)
def test_query_matches_reference_sql(spark, medium_data, query, sql):
    result = query(spark, medium_data)
    with duckdb.connect() as connection:
        connection.register("documents", read_arrow_table(medium_data, "documents"))
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_rows_equal(result, expected.fetchall())


def test_byte_dedup_matches_reference(spark, small_data):
    reference = reference_byte_dedup(read_document_texts(small_data), 100)
    expected = [
        (doc_id, size, n_removed, len(spans), sha256_hex(kept_bytes))
        for doc_id, (size, n_removed, spans, kept_bytes) in reference.items()
    ]
    assert_rows_equal(queries.repeated_bytes_removed(spark, small_data), expected)


def test_near_duplicate_groups_match_reference(spark, small_data):
    expected = [
        (doc_id, *row[:-1])
        for doc_id, row in reference_jaccard_dedup(
            read_document_texts(small_data)
        ).items()
    ]
    assert_rows_equal(queries.near_duplicate_groups(spark, small_data), expected)


def test_language_model_scores_match_reference(spark, small_data):
    rows = list(read_document_texts(small_data).items())
    scores_df = queries.language_model_scores(spark, small_data).drop("bits_per_byte")
    assert_rows_equal(
        scores_df, reference_ppm_scores(rows, lambda doc_id: fold(doc_id, 7) != 2, 5)
    )


def test_token_round_trip(spark, medium_data):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    reference_tokenizer = tokenizers.Tokenizer.from_file(path)
    expected = []
    for doc_id, text in read_document_texts(medium_data).items():
        token_ids, size, decoded = reference_tokenize(reference_tokenizer, text)
        serialised_ids = " ".join(map(str, token_ids))
        expected.append(
            (
                doc_id,
                size,
                sha256_hex(serialised_ids.encode()),
                sha256_hex(decoded.encode()),
            )
        )
    assert_rows_equal(queries.token_round_trip(spark, medium_data), expected)


def test_detects_toxicity_in_held_out_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir)
    rows = scores_df.join(queries.read_labels(spark, data_dir), "doc_id").collect()
    assert all(row.held_out == (fold(row.doc_id, 5) == 0) for row in rows)
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]


def test_pseudonymisation_only_changes_texts_with_pii(spark, medium_data):
    texts = read_document_texts(medium_data)
    rows = queries.pseudonymised_texts(spark, medium_data).collect()
    assert {kind for row in rows for kind in row.kinds} >= {
        "email",
        "phone",
        "card",
        "ip_address",
    }
    for row in rows:
        assert len(row.text) == len(texts[row.doc_id]) and "example.com" not in row.text
        assert (row.text != texts[row.doc_id]) == (row.n_replaced > 0)


def test_each_pipeline_stage_produces_expected_output(spark, medium_data):
    docs = queries.read_documents(spark, medium_data)
    stage_outputs = {}
    input_dtypes = docs.dtypes
    input_rows = docs.collect()
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = checkpoint(stage(spark, docs, medium_data))
        stage_outputs[name] = docs.collect()

    predictions = collect_by_id(
        queries.toxicity_scores(spark, medium_data), "predicted"
    )
    assert_rows_equal(
        stage_outputs["toxicity"],
        [row for row in input_rows if predictions[row.doc_id] == (0,)],
    )
    first_row_by_text = {
        normalise_whitespace(row.text): row
        for row in sorted(stage_outputs["toxicity"], reverse=True)
    }
    assert_rows_equal(stage_outputs["exact_dedup"], first_row_by_text.values())
    groups = reference_jaccard_dedup(
        {row.doc_id: row.text for row in first_row_by_text.values()}
    )
    assert_rows_equal(
        stage_outputs["jaccard_dedup"],
        [row for row in first_row_by_text.values() if groups[row.doc_id][3]],
    )
    assert (
        len(input_rows)
        > len(stage_outputs["toxicity"])
        > len(first_row_by_text)
        > len(stage_outputs["jaccard_dedup"])
    )

    deduped_rows = stage_outputs["jaccard_dedup"]
    mixed_rows = stage_outputs["source_mix"]
    deduped_word_count, mixed_word_count = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (deduped_rows, mixed_rows)
    )
    assert set(mixed_rows) <= set(deduped_rows) and mixed_word_count == pytest.approx(
        1.5 * deduped_word_count, rel=0.02
    )
    assert Counter(row.doc_id for row in stage_outputs["bpe"]) == Counter(
        row.doc_id for row in mixed_rows
    )


@pytest.mark.parametrize("has_rows", [True, False])
def test_pipeline_handles_edge_cases_and_empty_input(spark, texts, tmp_path, has_rows):
    rows = [
        *texts.items(),
        *[(3, "said twice", None)] * 2,
        (None, "no id", "other"),
    ] * has_rows
    labels_df = spark.createDataFrame(
        [(None, 1), (3, None)] * has_rows, "doc_id bigint, toxic int"
    )
    tables = {
        "documents": with_clashing_columns(create_documents_df(spark, rows)),
        "labels": labels_df,
    }
    for name, df in tables.items():
        df.write.parquet(str(Path(tmp_path, f"{name}.parquet")))
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    counts_by_id = Counter(row.doc_id for row in result)
    assert (counts_by_id[3], counts_by_id[None]) == (2 * has_rows, 2 * has_rows)
    assert all(
        row.n_tokens == len(row.token_ids) and row["a.b"] == "mine" for row in result
    )
