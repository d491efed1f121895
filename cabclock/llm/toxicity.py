"""Toxicity classifier trained with weak supervision.

1. Lexicon and regex voters (labelling functions) vote on every text. If labels are available,
   additional lexicons are mined from them.
2. A label model estimates voter accuracies and dependencies from the votes on all texts, and
   converts each text's votes into a probability (soft label).
3. A linear classifier is trained on the soft labels, and can use terms that no voter covers.
"""

import json
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    make_valid_utf8,
    xxhash64,
)

from cabclock.llm.arrays import from_lists, to_lists
from cabclock.llm.corpus import text_or_empty
from cabclock.llm.label_model import LabelModel
from cabclock.llm.linear_model import Features, LinearModel, fit_weights
from cabclock.llm.tables import checkpoint
from cabclock.llm.tasks import Columns, chunked_udf, map_chunks
from cabclock.llm.term_mining import mine_lexicon, find_discriminative_terms
from cabclock.llm.terms import Terms
from cabclock.llm.voters import VOTE_LEVELS, VoterEnsemble
from cabclock.sources.filesystem import read_text, write_text
from cabclock.sources.scratch import scratch_scope

# All votes for a text must fit in one packed 64-bit integer.
MAX_VOTERS = 39

_MINED_VOTERS = 3
# Maximum number of labels to broadcast (32 MB).
_MAX_BROADCAST_LABELS = 1_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted toxicity model. Voters in ``label_model`` follow the order of ``panel.names``."""

    panel: VoterEnsemble
    label_model: LabelModel
    classifier: LinearModel

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic, based only on the text itself."""
        return chunked_udf(self.classifier.probabilities, "double")(
            _to_valid_utf8(text)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file at any URI accessible to Spark."""
        payload = {
            "panel": {kind: dict(voters) for kind, voters in vars(self.panel).items()},
            "label_model": {
                name: arr.tolist() for name, arr in vars(self.label_model).items()
            },
            "vocabulary": self.classifier.features.vocabulary.to_pylist(),
            "weights": self.classifier.weights.tolist(),
        }
        write_text(spark, path, json.dumps(payload))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        payload = json.loads(read_text(spark, path))
        ensemble = VoterEnsemble(**payload["panel"])
        params = {
            name: np.array(values) for name, values in payload["label_model"].items()
        }
        features = Features(ensemble, pa.array(payload["vocabulary"], pa.string()))
        return cls(
            ensemble,
            LabelModel(**params),
            LinearModel(features, np.array(payload["weights"])),
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    ensemble: VoterEnsemble = VoterEnsemble(),
    most_terms: int = 20_000,
    classifier_rows: int = 20_000,
) -> ToxicityModel:
    """Fit a model on ``docs``. ``labels`` (``doc_id``, ``toxic`` 0 or 1) may cover any subset.

    Lexicons are mined from all labelled texts, and the label model uses the votes on all texts.
    The classifier is fitted on at most ``classifier_rows`` texts, sampled by a hash of id and text,
    with a learned vocabulary of at most ``most_terms`` terms. All three steps count exact and near
    duplicates as one text, unless their labels or votes differ.

    Null labels and labels with a null id are ignored, and multiple labels per document are
    averaged. Null text is treated as empty. A model fitted on empty input scores every text 0.5.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"), _to_valid_utf8("text").alias("text")
    )
    with scratch_scope(docs.sparkSession):
        labels = _average_labels(texts, labels)
        mined_terms = mine_lexicon(texts.join(labels, "doc_id").select("text", "toxic"))
        ensemble = ensemble.joined_by("mined", mined_terms, _MINED_VOTERS)
        votes_df = _compute_votes(texts, ensemble)
        label_model = _fit_label_model(votes_df, labels, len(ensemble.names))
        sample = _sample_with_soft_labels(
            texts, votes_df, ensemble, label_model, classifier_rows
        )
        top_terms = find_discriminative_terms(sample).orderBy("rank").limit(most_terms)
        vocabulary = pa.array([row.term for row in top_terms.collect()], pa.string())
        classifier = _fit_classifier(sample, Features(ensemble, vocabulary))
    return ToxicityModel(ensemble, label_model, classifier)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Existing columns with those names are overwritten and all others pass through. Each row is
    scored independently and without truncation, regardless of its id or length. Null text is scored
    as an empty string, and empty input produces empty output.
    """
    scored = docs.withColumn("score", model.score())
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` predicts as toxic, leaving columns unchanged."""
    return docs.filter(model.score() < threshold)


def _to_valid_utf8(text: Column | str) -> Column:
    return make_valid_utf8(text_or_empty(text))


def _sampling_hash() -> Column:
    return xxhash64("doc_id", "text")


def _average_labels(texts: DataFrame, labels: DataFrame | None) -> DataFrame:
    if labels is None:
        labels = texts.limit(0).withColumn("toxic", lit(0))
    valid = labels.select(
        col("doc_id").cast("bigint"), col("toxic").cast("double")
    ).dropna()
    averaged = checkpoint(valid.groupBy("doc_id").agg(avg("toxic").alias("toxic")))
    return (
        broadcast(averaged) if averaged.count() <= _MAX_BROADCAST_LABELS else averaged
    )


def _compute_votes(texts: DataFrame, ensemble: VoterEnsemble) -> DataFrame:
    """Return ``doc_id``, ``draw`` (sampling hash), ``copy_group`` and ``ballot`` (packed votes)."""
    if not 1 <= len(ensemble.names) <= MAX_VOTERS:
        raise ValueError(
            f"With the mined lexicons, a panel needs 1 to {MAX_VOTERS} voters"
        )

    def apply_voters(chunk: pa.RecordBatch) -> Columns:
        terms = Terms(chunk["text"])
        packed_votes = ensemble.votes(terms) @ VOTE_LEVELS ** np.arange(
            len(ensemble.names)
        )
        return [chunk["doc_id"], chunk["draw"], terms.copy_groups(), packed_votes]

    hashed = texts.withColumn("draw", _sampling_hash())
    schema = "doc_id bigint, draw bigint, copy_group bigint, ballot bigint"
    return checkpoint(map_chunks(hashed, apply_voters, schema))


def _fit_label_model(
    votes_df: DataFrame, labels: DataFrame, num_voters: int
) -> LabelModel:
    """Fit the label model, collecting only one row per distinct vote pattern and label."""
    label_col = coalesce(F.round("toxic", 1), lit(float("nan"))).alias("known")
    vote_counts = votes_df.join(labels, "doc_id", "left").groupBy("ballot", label_col)
    vote_counts = vote_counts.agg(count_distinct("copy_group")).toArrow()
    vote_counts = vote_counts.sort_by([("ballot", "ascending"), ("known", "ascending")])
    packed_votes, known_labels, counts = (
        column.to_numpy() for column in vote_counts.columns
    )
    votes = packed_votes[:, None] // VOTE_LEVELS ** np.arange(num_voters) % VOTE_LEVELS
    return LabelModel.fit(votes, counts, known_labels)


def _sample_with_soft_labels(
    texts: DataFrame,
    votes_df: DataFrame,
    ensemble: VoterEnsemble,
    label_model: LabelModel,
    max_rows: int,
) -> DataFrame:
    """Sample the texts with the smallest hashes, with the label model's posterior as ``toxic``.

    Duplicates with identical votes are reduced to one text, so every row has a ``weight`` of 1.
    """
    min_hashes = votes_df.groupBy("copy_group", "ballot").agg(
        F.min("draw").alias("draw")
    )
    sample_keys = min_hashes.select("draw").orderBy("draw").limit(max_rows)
    sampled = texts.withColumn("draw", _sampling_hash()).join(
        broadcast(sample_keys), "draw", "left_semi"
    )

    def add_soft_labels(chunk: pa.RecordBatch) -> Columns:
        return [
            chunk["text"],
            label_model.posterior(ensemble.votes(Terms(chunk["text"]))),
        ]

    labelled = map_chunks(
        sampled.dropDuplicates(["draw"]), add_soft_labels, "text string, toxic double"
    )
    return checkpoint(labelled).withColumn("weight", lit(1.0))


def _fit_classifier(sample: DataFrame, features: Features) -> LinearModel:
    def featurize(chunk: pa.RecordBatch) -> Columns:
        feature_ids, offsets = features.of(chunk["text"])
        return [to_lists(offsets, feature_ids), chunk["toxic"]]

    grouped = map_chunks(sample, featurize, "present array<int>, toxic double").groupBy(
        "present"
    )
    grouped = (
        grouped.agg(count("*"), F.round(F.sum("toxic"), 6)).orderBy("present").toArrow()
    )
    feature_ids, counts, label_sums = (
        column.combine_chunks() for column in grouped.columns
    )
    weights = fit_weights(
        *from_lists(feature_ids),
        counts.to_numpy(),
        label_sums.to_numpy(),
        features.size,
    )
    return LinearModel(features, weights)
