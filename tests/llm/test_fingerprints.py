import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from cabclock.llm.arrays import mix64
from cabclock.llm.fingerprints import (
    compare_documents,
    fingerprint_documents,
    list_anchors,
    match_fingerprints,
)
from cabclock.llm.syncmers import Syncmers
from tests.helpers import assert_rows_equal
from tests.llm.corpora import collect_by_id, create_documents_df, random_text


def closed_syncmers(text: str | None, k: int, s: int) -> list[int]:
    data = (text or "").encode()
    smers = [
        int.from_bytes(data[pos : pos + s], "little") << 8 * (8 - s)
        for pos in range(len(data))
    ]
    hashes = mix64(np.array(smers, np.uint64)).tolist()
    windows = (hashes[start : start + k - s + 1] for start in range(len(data) - k + 1))
    return [
        start
        for start, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ] or [0]


@pytest.mark.parametrize("syncmers", [Syncmers(), Syncmers(9, 8)])
def test_anchors_match_brute_force_and_have_bounded_gaps(docs, texts, syncmers):
    k, s = syncmers.k, syncmers.s
    expected = {doc_id: closed_syncmers(text, k, s) for doc_id, text in texts.items()}
    anchors_df = list_anchors(docs, syncmers).drop("anchor")
    assert_rows_equal(
        anchors_df,
        [(doc_id, start) for doc_id, starts in expected.items() for start in starts],
    )
    assert max(np.diff([0, *starts]).max() for starts in expected.values()) <= k - s


def test_passage_anchors_are_context_independent():
    rng = random.Random(1)
    passage = random_text(rng, 40)
    anchors = Syncmers().anchors(
        pa.array([passage, random_text(rng, 9) + passage + random_text(rng, 9)])
    )
    standalone_hashes, embedded_hashes = np.split(anchors.hash, anchors.bounds[1:-1])
    assert len(standalone_hashes) > 5 and set(standalone_hashes) <= set(embedded_hashes)


def test_fingerprints_are_equal_for_equal_texts(docs, texts):
    fingerprints_df = fingerprint_documents(docs)
    fingerprints = collect_by_id(fingerprints_df, "fingerprint")
    pairs = {
        (texts[doc_id] or "", fingerprint)
        for doc_id, fingerprint in fingerprints.items()
    }
    assert (
        len(pairs)
        == len({text or "" for text in texts.values()})
        == len(set(fingerprints.values()))
    )
    similarity_df = fingerprints_df.select(
        match_fingerprints("fingerprint", "fingerprint")["likeness"]
    )
    assert_rows_equal(similarity_df.distinct(), [(1.0,)])


def test_moved_passage_is_located_and_similarity_reflects_overlap(spark):
    rng = random.Random(2)
    passage, prefix, suffix = (random_text(rng, 400) for _ in range(3))
    docs = create_documents_df(
        spark, {1: passage + suffix, 2: random_text(rng, 800), 3: None}
    )
    comparison_df = compare_documents(docs, {"source": lit(prefix + passage)})
    matches = collect_by_id(comparison_df, "source.likeness", "source.passages")
    similarity, [(start, other_start, length)] = matches[1]
    assert similarity == pytest.approx(0.5, abs=0.06)
    assert other_start - start == len(prefix.encode())
    assert length == pytest.approx(len(passage.encode()), abs=50)
    assert matches[2] == matches[3] == (0.0, [])


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, no_docs):
    rows = fingerprint_documents(
        create_documents_df(spark, [(None, "a"), (1, "a"), (1, "a")])
    ).collect()
    assert len(rows) == 3 and len({row.fingerprint for row in rows}) == 1
    assert (
        fingerprint_documents(no_docs).collect()
        == list_anchors(no_docs).collect()
        == []
    )
