"""Tests that results are unchanged when shuffle output is lost and recomputed."""

import pytest
from pyspark.sql.functions import col

from cabclock.llm import exact_dedup, jaccard, lm_scoring, mixing, toxicity
from cabclock.llm.substring_dedup import remove_repeated_windows
from cabclock.llm.suffix_dedup import remove_repeated_bytes
from cabclock.llm.tables import checkpoint
from tests.faults import losing_shuffle_output
from tests.helpers import assert_rows_equal
from tests.llm.corpora import create_documents_df

SHUFFLING_OPERATORS = {
    "language model": lambda docs: lm_scoring.score_documents(
        docs, col("doc_id") % 3 != 0
    ),
    "near copies": lambda docs: jaccard.find_near_duplicates(docs, count_links=True),
    "toxicity": lambda docs: toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs)),
    "repeated bytes": remove_repeated_bytes,
    "repeated words": remove_repeated_windows,
    "source mix": lambda docs: mixing.plan_mix(docs, mixing.cyclic_weights(docs, [1])),
    "exact copies of repeated rows": lambda docs: exact_dedup.find_exact_duplicates(
        docs.union(docs)
    ),
}


@pytest.mark.parametrize("name", SHUFFLING_OPERATORS)
def test_results_are_unchanged_after_shuffle_output_loss(spark, texts, name):
    docs = checkpoint(create_documents_df(spark, texts))
    operator = SHUFFLING_OPERATORS[name]
    with losing_shuffle_output(spark) as lost_outputs:
        recovered_rows = operator(docs).collect()
    assert lost_outputs
    assert_rows_equal(recovered_rows, operator(docs))
