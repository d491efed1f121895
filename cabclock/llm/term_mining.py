"""Mine terms that indicate toxicity from texts with a ``toxic`` label between 0 and 1."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    dense_rank,
    length,
    lit,
    log,
    struct,
    try_divide,
    xxhash64,
)

from cabclock.llm.tables import checkpoint, with_group_aggregates
from cabclock.llm.tasks import CHUNK_BYTES, Columns, map_chunks
from cabclock.llm.terms import Terms

# A discriminative term occurs mostly in toxic texts, and significantly so: its log-likelihood ratio
# against the corpus base rate must reach _MIN_EVIDENCE nats.
_MIN_PRECISION = 0.8
_MIN_EVIDENCE = 10.0

_CANDIDATES_PER_TEXT = 4
_MIN_CANDIDATE_SUPPORT = 3

# Use smaller chunks because a text grows to many times its size when exploded into terms.
_TERM_COUNT_CHUNK_BYTES = CHUNK_BYTES // 8
# Larger tables fall back to a shuffle join, with the same result.
_MAX_BROADCAST_ROWS = 200_000


def find_discriminative_terms(weighted_df: DataFrame) -> DataFrame:
    """Return each discriminative ``term`` with a ``rank`` struct that sorts highest odds first.

    ``rank.clean`` holds the term's non-toxic occurrence count. Texts are weighted by ``weight``.
    The base rate is the toxic fraction of all occurrences. These count each distinct word once per
    text, so repetition does not increase a text's influence.
    """

    def count_terms(chunk: pa.RecordBatch) -> Columns:
        weights = chunk["weight"].to_numpy()
        return Terms(chunk["text"]).totals(weights, weights * chunk["toxic"].to_numpy())

    def llr_component(observed: Column, expected_rate: float) -> Column:
        return coalesce(
            observed * log(observed / (expected_rate * col("uses"))), lit(0.0)
        )

    counts = map_chunks(
        weighted_df, count_terms, "term string, uses double, toxic double"
    ).groupBy("term")
    sum_exprs = (F.round(F.sum(name), 6).alias(name) for name in ("uses", "toxic"))
    counts = checkpoint(counts.agg(*sum_exprs))
    base_rate = counts.agg(try_divide(F.sum("toxic"), F.sum("uses"))).first()[0]
    if not base_rate or base_rate >= 1:
        # No term is discriminative unless the corpus has both toxic and clean occurrences.
        counts, base_rate = counts.limit(0), 0.5

    toxic = col("toxic")
    clean = col("uses") - col("toxic")
    log_likelihood_ratio = llr_component(toxic, base_rate) + llr_component(
        clean, 1 - base_rate
    )
    is_mostly_toxic = toxic > max(_MIN_PRECISION, base_rate) * col("uses")
    discriminative_df = counts.filter(
        is_mostly_toxic & (log_likelihood_ratio >= _MIN_EVIDENCE)
    )
    rank = struct(-toxic / (clean + 1), -length("term"), "term", clean.alias("clean"))
    return discriminative_df.select("term", rank.alias("rank"))


def mine_lexicon(labelled_df: DataFrame) -> list[str]:
    """Return a pruned list of discriminative terms, best-ranked first.

    Each group of duplicates counts as one text throughout. Benign words in toxic texts can still
    appear discriminative, so each toxic text contributes only its top-ranked terms as candidates.
    A candidate is kept if its support meets the minimum and exceeds its clean occurrence count.
    Only the retained terms are collected to the driver.
    """
    discriminative_df = checkpoint(
        find_discriminative_terms(_with_weights(labelled_df))
    )

    def explode_terms(chunk: pa.RecordBatch) -> Columns:
        terms = Terms(chunk["text"])
        text_idx, word, term = terms.uses()
        return [
            chunk["text_key"].take(text_idx),
            terms.signatures()[text_idx],
            word,
            term,
        ]

    toxic_df = labelled_df.filter("toxic >= 0.5").select(
        "text", xxhash64("text").alias("text_key")
    )
    schema = "text_key bigint, sponsor bigint, word string, term string"
    occurrences_df = map_chunks(
        toxic_df, explode_terms, schema, _TERM_COUNT_CHUNK_BYTES
    )
    by_word = occurrences_df.join(
        _broadcast_if_small(discriminative_df), "term"
    ).groupBy("text_key", "sponsor", "word")
    rank_in_text = dense_rank().over(Window.partitionBy("text_key").orderBy("rank"))
    ranked_df = by_word.agg(F.min("rank").alias("rank")).withColumn(
        "place", rank_in_text
    )
    by_candidate = ranked_df.filter(col("place") <= _CANDIDATES_PER_TEXT).groupBy(
        "rank"
    )
    support_df = by_candidate.agg(count_distinct("sponsor").alias("sponsors"))
    support = col("sponsors")
    lexicon_df = support_df.filter(
        (support >= _MIN_CANDIDATE_SUPPORT) & (support > col("rank.clean"))
    )
    return [rank.term for (rank,) in sorted(lexicon_df.select("rank").collect())]


def _broadcast_if_small(checkpointed_df: DataFrame) -> DataFrame:
    return (
        broadcast(checkpointed_df)
        if checkpointed_df.count() <= _MAX_BROADCAST_ROWS
        else checkpointed_df
    )


def _with_weights(labelled_df: DataFrame) -> DataFrame:
    """Add a ``weight`` that sums to one over each group of duplicates with the same label."""

    def assign_duplicate_groups(chunk: pa.RecordBatch) -> Columns:
        return [chunk["text_key"], chunk["toxic"], Terms(chunk["text"]).copy_groups()]

    keyed_df = labelled_df.withColumn("text_key", xxhash64("text"))
    members_df = map_chunks(
        keyed_df,
        assign_duplicate_groups,
        "text_key bigint, toxic double, copy_group bigint",
    )
    members_df = checkpoint(members_df.groupBy(members_df.columns).count())
    group_sizes_df = with_group_aggregates(
        members_df, ["copy_group", "toxic"], copies=F.sum("count")
    )
    duplicates_df = checkpoint(
        group_sizes_df.filter("copies > 1").select("text_key", "toxic", "copies")
    )
    joined_df = keyed_df.join(
        _broadcast_if_small(duplicates_df), ["text_key", "toxic"], "left"
    )
    return joined_df.select(
        "text", "toxic", (1 / coalesce("copies", lit(1))).alias("weight")
    )
