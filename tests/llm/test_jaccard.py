import random

import pytest

from cabclock.llm.jaccard import Similarity, drop_near_duplicates, find_near_duplicates
from cabclock.llm.set_join import SetJoin
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    apply_random_edits,
    assign_doc_ids,
    random_text,
)
from tests.llm.plain import reference_jaccard_dedup

COLUMNS = ("n_shingles", "component_id", "component_size", "kept", "n_links")


def make_near_duplicate_texts() -> dict:
    """Generate a large cluster near the similarity threshold, a chain of single edits, and independent pairs."""
    rng = random.Random(11)
    base_text = random_text(rng, 90)
    edit_chain = [random_text(rng, 70)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = edit_chain + [
        apply_random_edits(rng, base_text, rng.randint(0, 4)) for _ in range(150)
    ]
    for _ in range(20):
        text = random_text(rng, rng.randint(8, 60))
        texts += [text, apply_random_edits(rng, text, 1)]
    rng.shuffle(texts)
    return assign_doc_ids(texts)


@pytest.mark.parametrize("width, threshold", [(5, 0.75), (1, 0.3)])
def test_components_and_link_counts_match_brute_force(docs, texts, width, threshold):
    result = find_near_duplicates(docs, Similarity(width, threshold), count_links=True)
    assert collect_by_id(result, *COLUMNS) == reference_jaccard_dedup(
        texts, width, threshold
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_cluster_spanning_many_blocks_matches_brute_force(spark, count_links):
    texts = make_near_duplicate_texts()
    columns = COLUMNS if count_links else COLUMNS[:-1]
    result = find_near_duplicates(
        create_documents_df(spark, texts), Similarity(block_tokens=1500), count_links
    )
    expected = {
        doc_id: row[: len(columns)]
        for doc_id, row in reference_jaccard_dedup(texts).items()
    }
    assert collect_by_id(result, *columns) == expected


def test_block_probes_are_bounded_for_large_cluster(spark, monkeypatch):
    probe_counts = []
    original_visits = SetJoin._visits

    def spy_on_visits(*args):
        probes_df = original_visits(*args)
        probe_counts.append(probes_df.count())
        return probes_df

    monkeypatch.setattr(SetJoin, "_visits", spy_on_visits)
    rng = random.Random(5)
    base_text = random_text(rng, 200)
    docs = create_documents_df(
        spark,
        assign_doc_ids(apply_random_edits(rng, base_text, 2) for _ in range(1000)),
    )
    assert drop_near_duplicates(docs, Similarity(block_tokens=2500)).count() == 1
    # Comparing every document against all 100 blocks would take 100,000 probes.
    assert sum(probe_counts) < 15_000


def test_similarity_threshold_is_inclusive(spark):
    texts = {
        1: "a b c d e f g",
        2: "a b c d e f g h",
        3: "m n o p q r s",
        4: "m n o p q r s t u",
    }
    result = find_near_duplicates(create_documents_df(spark, texts))
    assert collect_by_id(result, "component_id") == {1: (1,), 2: (1,), 3: (3,), 4: (4,)}


def test_removes_duplicate_rows_and_keeps_empty_and_null_texts(spark):
    rows = [(3, "x y"), (3, "x y"), (None, "X Y"), (None, "z"), (3, "w")]
    rows += [(8, ""), (9, ""), (10, None)]
    deduped_df = drop_near_duplicates(create_documents_df(spark, rows)).drop("source")
    assert_rows_equal(deduped_df, [(3, "x y"), *rows[3:]])


def test_empty_input(no_docs):
    assert find_near_duplicates(no_docs).collect() == []
