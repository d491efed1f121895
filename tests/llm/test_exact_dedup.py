from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabclock.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from cabclock.llm.quotient_filter import QuotientFilter
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    collect_by_id,
    sha256_hex,
    create_documents_df,
    normalise_whitespace,
)


@pytest.mark.parametrize("bits, docs_per_shard", [(60, 500_000), (60, 5), (4, 20)])
def test_groups_match_brute_force_even_when_fingerprints_collide(
    docs, texts, bits, docs_per_shard
):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[normalise_whitespace(text)].append(doc_id)
    expected = {
        doc_id: (ids[0], len(ids), doc_id == ids[0], sha256_hex(text.encode()))
        for text, ids in groups.items()
        for doc_id in ids
    }
    result = find_exact_duplicates(docs, bits, docs_per_shard)
    assert (
        collect_by_id(result, "keep_id", "group_size", "kept", "text_sha256")
        == expected
    )


def test_kept_rows_are_unchanged(docs, texts):
    first_id_by_text = {
        normalise_whitespace(text): doc_id for doc_id, text in reversed(texts.items())
    }
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduped_df, docs.filter(docs["doc_id"].isin(*first_id_by_text.values()))
    )


def test_removes_duplicate_rows_and_prefers_non_null_ids(spark):
    rows = [
        *[(4, "hot")] * 300,
        (None, "hot"),
        (4, "other"),
        (None, "lone"),
        (None, "lone"),
    ]
    deduped_df = drop_exact_duplicates(create_documents_df(spark, rows)).drop("source")
    assert_rows_equal(deduped_df, [(4, "hot"), (4, "other"), (None, "lone")])


def test_empty_input(no_docs):
    assert find_exact_duplicates(no_docs).collect() == []


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 255), min_size=1, max_size=300), min_size=1, max_size=4
    )
)
def test_quotient_filters_of_any_size_merge_losslessly(parts):
    filters = [
        QuotientFilter.build(np.array(part), np.ones(len(part), int), 8)
        for part in parts
    ]
    fingerprints, counts = QuotientFilter.merge(filters, 8).items()
    assert list(zip(fingerprints, counts)) == sorted(Counter(sum(parts, [])).items())
