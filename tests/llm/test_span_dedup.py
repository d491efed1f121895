import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabclock.llm.difference_cover import COVER, PERIOD, sorted_suffix_blocks
from cabclock.llm.repeats import ShardingConfig
from cabclock.llm.substring_dedup import remove_repeated_windows
from cabclock.llm.suffix_dedup import remove_repeated_bytes
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    assign_doc_ids,
    random_text,
)
from tests.llm.plain import reference_byte_dedup, reference_word_dedup


def collect_dedup_results(result) -> dict:
    return collect_by_id(result, *result.columns[1:])


@pytest.mark.parametrize(
    "window, sharding",
    [
        (20, ShardingConfig()),
        (3, ShardingConfig(100, passes=3)),
        (4, ShardingConfig(100, passes=1, fan_out=10)),
    ],
    ids=["as usual", "many shards", "by relays"],
)
def test_repeated_windows_match_brute_force(docs, texts, window, sharding):
    result = remove_repeated_windows(docs, window, sharding)
    assert collect_dedup_results(result) == reference_word_dedup(texts, window)


def test_keeps_first_occurrence_when_shard_spans_arrow_batches(spark):
    texts = assign_doc_ids(["one two three four"] * 40)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        result = collect_dedup_results(
            remove_repeated_windows(
                create_documents_df(spark, texts), 3, ShardingConfig(1, passes=1)
            )
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert result == reference_word_dedup(texts, 3)


@pytest.mark.parametrize(
    "length, bucket_bytes", [(100, 1 << 20), (100, 400), (14, 20_000)]
)
def test_repeated_bytes_match_brute_force(docs, texts, length, bucket_bytes):
    result = remove_repeated_bytes(docs, length, bucket_bytes)
    assert collect_dedup_results(result) == reference_byte_dedup(texts, length)


def test_binary_alphabet_and_periodic_texts_match_brute_force(spark):
    rng = random.Random(3)
    random_texts = ["".join(rng.choices("ab", k=rng.randint(0, 80))) for _ in range(60)]
    periodic_texts = [
        (chr(0x100 + n) + "xyz"[: n % 4]) * (2 + n % 9) for n in range(60)
    ]
    texts = assign_doc_ids(random_texts + periodic_texts)
    result = remove_repeated_bytes(create_documents_df(spark, texts), 12, 300)
    assert collect_dedup_results(result) == reference_byte_dedup(texts, 12)


def test_matches_do_not_cross_document_boundaries(spark):
    text = random_text(random.Random(1), 30)
    halves = [" ".join(text.split()[:15]), " ".join(text.split()[15:])]
    docs = (
        create_documents_df(spark, assign_doc_ids([*halves, text]))
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    for result in (remove_repeated_windows(docs), remove_repeated_bytes(docs)):
        assert [row.n_removed for row in result.collect()] == [0, 0, 0]


@pytest.mark.parametrize("remove", [remove_repeated_windows, remove_repeated_bytes])
def test_duplicate_rows_count_as_repeats_and_null_ids_sort_last(spark, remove):
    text = random_text(random.Random(2), 50)
    result = remove(
        create_documents_df(spark, [(None, text), (5, text), (5, text), (5, "short")])
    )
    actual = [
        (row.doc_id, row[1] > 10, row.n_removed == row[1]) for row in result.collect()
    ]
    assert_rows_equal(
        actual,
        [(None, True, True), (5, True, False), (5, True, True), (5, False, False)],
    )


@pytest.mark.parametrize("remove", [remove_repeated_windows, remove_repeated_bytes])
def test_empty_input(no_docs, remove):
    assert remove(no_docs).collect() == []


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.binary(min_size=1, max_size=3), st.integers(1, 70)), max_size=5
    )
)
def test_suffixes_with_long_common_prefixes_are_fully_sorted(parts):
    data = b"".join(pattern * repeats for pattern, repeats in parts) * 2
    blocks = sorted_suffix_blocks(
        np.frombuffer(data, np.uint8), np.arange(len(data)), 16
    )
    expected = sorted(range(len(data)), key=lambda start: data[start:] + b"\x01")
    assert np.concatenate(list(blocks)).tolist() == expected


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))
