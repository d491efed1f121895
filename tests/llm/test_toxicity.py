import random
import re

import numpy as np
import pyarrow as pa
import pytest

from cabclock.llm.label_model import LabelModel
from cabclock.llm.terms import STEM_LETTERS, Terms
from cabclock.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from cabclock.llm.voters import VoterEnsemble
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    random_text,
    with_clashing_columns,
)

# Synthetic test data: invented insults absent from every lexicon, and insults in the built-in lexicons.
UNLISTED_INSULTS = ["grubnash", "grubnashen", "snivlock", "snivlocker", "blorp"]
LISTED_INSULTS = ["idiot", "stupid", "scum", "loser", "shut up"]


def make_toxic_text(rng: random.Random, insults: list[str]) -> str:
    return f"{random_text(rng, 20)}, {'! '.join(rng.choices(insults, k=3)).upper()}. {random_text(rng, 20)}"


def make_corpus(seed: int, insults: list[str]) -> dict[int, str]:
    """Generate a corpus in which every eighth document is toxic."""
    rng = random.Random(seed)
    return {
        n: make_toxic_text(rng, insults) if n % 8 == 0 else random_text(rng, 45)
        for n in range(640)
    }


def get_flagged_ids(spark, model, texts: dict) -> set[int]:
    predictions = collect_by_id(
        score_toxicity(create_documents_df(spark, texts), model), "predicted"
    )
    return {doc_id for doc_id, (predicted,) in predictions.items() if predicted}


def test_voters_count_words_inflections_and_patterns():
    ensemble = VoterEnsemble()
    texts = ["“Idiot!” Idiots, IDIOTIC.", "stupid; shut up", "idiom scumble class", ""]
    votes = ensemble.votes(Terms(pa.array(texts)))
    nonzero_votes = [
        {name: vote for name, vote in zip(ensemble.names, row) if vote} for row in votes
    ]
    assert nonzero_votes == [{"insults": 2}, {"contempt": 1, "dismissal": 1}, {}, {}]
    stems = re.findall(r"(\w+)\*", " ".join(ensemble.lexicons.values()))
    assert {len(stem) for stem in stems} <= set(STEM_LETTERS)


def test_classifier_learns_from_weak_supervision_alone(spark):
    model = fit_toxicity(create_documents_df(spark, make_corpus(1, LISTED_INSULTS)))
    assert get_flagged_ids(spark, model, make_corpus(2, LISTED_INSULTS)) == set(
        range(0, 640, 8)
    )


def test_learns_out_of_lexicon_terms_from_dirty_labels(spark):
    label_rows = [(n, int(n % 8 == 0)) for n in range(400)] + [
        (None, 1),
        (3, None),
        (8, 1),
        (9999, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id bigint, toxic int")
    rows = [*make_corpus(1, UNLISTED_INSULTS).items(), (None, None), (5, ""), (5, "")]
    model = fit_toxicity(
        create_documents_df(spark, rows), labels_df, classifier_rows=500
    )
    assert get_flagged_ids(spark, model, make_corpus(2, UNLISTED_INSULTS)) == set(
        range(0, 640, 8)
    )
    refitted_model = fit_toxicity(
        create_documents_df(spark, rows).repartition(7), labels_df, classifier_rows=500
    )
    assert refitted_model.classifier.weights == pytest.approx(
        model.classifier.weights, abs=1e-6
    )


def test_saved_model_round_trips_and_is_not_overwritten(spark, output):
    docs = create_documents_df(spark, make_corpus(1, UNLISTED_INSULTS))
    model = fit_toxicity(
        docs, docs.selectExpr("doc_id", "int(doc_id % 8 = 0) AS toxic")
    )
    model.save(spark, output)
    with pytest.raises(FileExistsError):
        model.save(spark, output)
    loaded_model = ToxicityModel.load(spark, output)
    assert_rows_equal(score_toxicity(docs, loaded_model), score_toxicity(docs, model))
    assert loaded_model.panel == model.panel and len(
        loaded_model.classifier.features.vocabulary
    )
    assert np.array_equal(loaded_model.label_model.tables, model.label_model.tables)


def test_benign_words_from_duplicated_toxic_text_are_not_flagged(spark):
    duplicates = dict.fromkeys(range(800, 1040, 8), "quince marmalade blorp grubnash")
    texts = make_corpus(1, UNLISTED_INSULTS) | duplicates
    labels_df = spark.createDataFrame(
        [(n, int(n % 8 == 0)) for n in texts], ["doc_id", "toxic"]
    )
    model = fit_toxicity(create_documents_df(spark, texts), labels_df)
    assert get_flagged_ids(
        spark, model, {1: "quince marmalade", 2: "grubnash snivlock grubnash"}
    ) == {2}


@pytest.mark.parametrize(
    "ending", ["", " reply {}"], ids=["exact copies", "near copies"]
)
def test_heavily_duplicated_long_toxic_text_does_not_mask_other_toxicity(spark, ending):
    # Synthetic long document with an insult that appears in no other text.
    long_toxic_text = f"{random_text(random.Random(4), 3000)} zarnwit"
    duplicates = {
        n: long_toxic_text + ending.format(n) for n in range(800, 800 + 320 * 8, 8)
    }
    docs = create_documents_df(spark, make_corpus(1, UNLISTED_INSULTS) | duplicates)
    model = fit_toxicity(
        docs, docs.selectExpr("doc_id", "int(doc_id % 8 = 0) AS toxic")
    )
    assert get_flagged_ids(spark, model, make_corpus(2, UNLISTED_INSULTS)) == set(
        range(0, 640, 8)
    )


def test_short_texts_are_duplicates_only_if_words_match():
    groups = Terms(
        pa.array(["Quince!", "quince", "pear", "quince jam", ""])
    ).copy_groups()
    assert groups[0] == groups[1] and len(set(groups)) == 4


def test_classifier_vocabulary_limit_does_not_truncate_lexicons(spark):
    docs = create_documents_df(spark, make_corpus(1, UNLISTED_INSULTS))
    labels_df = docs.selectExpr("doc_id", "int(doc_id % 8 = 0) AS toxic")
    model = fit_toxicity(docs, labels_df, most_terms=1)
    assert len(model.classifier.features.vocabulary) == 1
    assert model.panel.votes(Terms(pa.array(UNLISTED_INSULTS))).any(axis=1).all()


def test_keeps_non_toxic_edge_cases_and_detects_toxicity_at_end_of_long_text(
    spark, docs
):
    model = fit_toxicity(create_documents_df(spark, make_corpus(1, LISTED_INSULTS)))
    long_text = random_text(random.Random(3), 30_000) + " stupid idiot, scum"
    combined_df = docs.union(
        with_clashing_columns(create_documents_df(spark, {-1000: long_text}))
    )
    assert_rows_equal(drop_toxic(combined_df, model), docs)
    scores = score_toxicity(
        create_documents_df(spark, [(None, None), (1, ""), (1, "")]), model
    ).collect()
    assert len(scores) == 3 and len({row.score for row in scores}) == 1


def test_empty_input(spark, no_docs):
    model = fit_toxicity(no_docs)
    assert score_toxicity(no_docs, model).collect() == []
    assert (
        score_toxicity(create_documents_df(spark, {1: "anything"}), model).first().score
        == 0.5
    )


def test_label_model_recovers_accuracies_and_correlated_voters_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(60_000) < 0.2
    rates = [(0.02, 0.7), (0.05, 0.6), (0.01, 0.5), (0.03, 0.8), (0.15, 0.4)]
    votes = [
        rng.random(len(is_toxic)) < np.where(is_toxic, tpr, fpr) for fpr, tpr in rates
    ]
    votes = np.column_stack(
        [*votes, votes[4] ^ (rng.random(len(is_toxic)) < 0.02)]
    ).astype(int)
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = LabelModel.fit(vote_patterns, counts, np.full(len(counts), np.nan))
    assert model.prior[1] == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [is_toxic[voter_votes > 0].mean() for voter_votes in votes.T], abs=0.04
    )
    edges = [
        {voter, parent} for voter, parent in enumerate(model.parents) if parent >= 0
    ]
    assert edges == [{4, 5}]
    assert model.correlations[4, 5] > 0.85 and abs(model.correlations[0, 1]) < 0.05
