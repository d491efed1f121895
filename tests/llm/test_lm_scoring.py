import random

import pytest
from pyspark.sql.functions import col, lit

from cabclock.llm.lm_scoring import score_documents
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    assign_doc_ids,
    random_text,
)
from tests.llm.plain import ReferencePpm, reference_ppm_scores


@pytest.mark.parametrize(
    "order, broadcast_units, escape",
    [(5, 500_000, "C"), (6, 300, "C"), (1, 0, "C"), (5, 300, "D")],
)
def test_scores_match_reference_models(docs, texts, order, broadcast_units, escape):
    result = score_documents(
        docs, col("doc_id") % 3 != 0, order, broadcast_units, escape
    )
    expected = reference_ppm_scores(
        list(texts.items()), lambda doc_id: doc_id % 3 != 0, order, escape
    )
    assert_rows_equal(result.drop("bits_per_byte"), expected)


@pytest.mark.parametrize("escape", ["C", "D"])
def test_reference_model_probabilities_sum_to_one(texts, escape):
    model = ReferencePpm(3, texts.values(), escape)
    for context in (b" ka", b"qka", b"???", b"\xff\xff\xff"):
        assert sum(
            model.probability(context, byte) for byte in range(256)
        ) == pytest.approx(1)


def test_held_out_text_has_lower_bits_per_byte_than_shuffled_text(spark):
    rng = random.Random(4)
    held_out_text = random_text(rng, 200)
    texts = assign_doc_ids(random_text(rng, 200) for _ in range(40))
    texts |= {
        1000: held_out_text,
        1001: "".join(rng.sample(held_out_text, len(held_out_text))),
    }
    bits_per_byte = collect_by_id(
        score_documents(create_documents_df(spark, texts), col("doc_id") < 1000),
        "bits_per_byte",
    )
    assert 2 * bits_per_byte[1000][0] < bits_per_byte[1001][0]


@pytest.mark.parametrize("first_held_out", [0, 2])
def test_null_and_duplicate_ids_with_and_without_training_rows(spark, first_held_out):
    rows = [(1, "a b"), (1, "a b"), (1, "c"), (None, "a d"), (2, None)]
    result = score_documents(
        create_documents_df(spark, rows), col("doc_id") < first_held_out
    )
    expected = reference_ppm_scores(
        rows, lambda doc_id: doc_id is not None and doc_id < first_held_out, 5
    )
    assert_rows_equal(result.drop("bits_per_byte"), expected)


def test_empty_input(no_docs):
    assert score_documents(no_docs, lit(True)).collect() == []
