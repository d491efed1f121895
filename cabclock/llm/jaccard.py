"""Near-duplicate detection using exact Jaccard similarity of word n-grams."""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    first,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from cabclock.llm.arrays import (
    sizes_to_offsets,
    mix64,
    concat_ranges,
    rolling_hashes,
    window_starts,
)
from cabclock.llm.corpus import KEY, KEY_SCHEMA, Corpus, document_identity
from cabclock.llm.repeats import Occurrences, ShardingConfig, find_repeats
from cabclock.llm.set_join import SetJoin
from cabclock.llm.tables import checkpoint, checkpoint_result, with_group_aggregates
from cabclock.llm.tasks import Columns, map_chunks
from cabclock.llm.words import BYTES_PER_WORD, Words


@dataclass(frozen=True)
class Similarity:
    """Settings for linking documents whose ``shingle_words``-grams meet the Jaccard ``threshold``.

    ``block_tokens`` and ``sharding`` limit task memory usage and do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    block_tokens: int = 500_000
    sharding: ShardingConfig = ShardingConfig()

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Similarity needs shingle_words >= 1 and 0 < threshold <= 1"
            )


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), count_links: bool = False
) -> DataFrame:
    """Run a similarity self-join and label each document with its connected component.

    Each document is represented by its distinct ASCII-lowercased word shingles; a text shorter
    than the shingle width forms a single shingle. Shingles are compared by 64-bit hash, and no
    candidate is skipped.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in the component), ``component_size`` and ``kept`` (whether it is the component's first
    document). ``count_links`` adds ``n_links``, the number of directly linked documents. Unlike
    clustering alone, this requires work for every pair of distinct texts in a component.

    Texts that are null or have no words are never linked, and long texts are not truncated. Null
    ids sort last and ties on id are broken by content, so duplicate rows are linked like any other
    copies and one is kept. Other columns are ignored, and empty input yields empty output.
    """
    return _group_near_duplicates(Corpus(docs), similarity, count_links).drop(*KEY)


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all columns unchanged."""
    corpus = Corpus(docs)
    return corpus.without(
        _group_near_duplicates(corpus, similarity, count_links=False).where("NOT kept")
    )


def _group_near_duplicates(
    corpus: Corpus, similarity: Similarity, count_links: bool
) -> DataFrame:
    count_fn = partial(_count_shingles, similarity.shingle_words)
    sizes = checkpoint(
        map_chunks(corpus.texts, count_fn, f"{KEY_SCHEMA}, doc_id bigint, size bigint")
    )
    clusters = checkpoint_result(
        corpus.spark,
        lambda: _cluster_candidates(corpus, sizes, similarity, count_links),
    )
    canonical_doc = coalesce("earliest", document_identity())
    return sizes.join(clusters, KEY, "left").select(
        *KEY,
        "doc_id",
        col("size").alias("n_shingles"),
        canonical_doc["doc_id"].alias("component_id"),
        coalesce("members", lit(1)).alias("component_size"),
        (canonical_doc == document_identity()).alias("kept"),
        *([coalesce("links", lit(0)).alias("n_links")] if count_links else []),
    )


def _cluster_candidates(
    corpus: Corpus, sizes: DataFrame, similarity: Similarity, count_links: bool
) -> DataFrame:
    """Cluster candidate documents and return ``earliest``, ``members`` and ``links`` for each."""
    set_join = SetJoin(
        Fraction(similarity.threshold).limit_denominator(), similarity.block_tokens
    )
    candidates = checkpoint_result(
        corpus.spark, lambda: _find_candidates(corpus, sizes, similarity, set_join)
    )
    distinct_sets = checkpoint(
        candidates.groupBy("signature", "size")
        .agg(
            first("tokens").alias("tokens"),
            count("*").alias("weight"),
            F.min(document_identity()).alias("first"),
        )
        .withColumn("set_id", monotonically_increasing_id())
    )
    if count_links:
        components = set_join.components_and_links(distinct_sets)
    else:
        components = set_join.components(distinct_sets).withColumn("links", lit(0))
    assignments = distinct_sets.join(components, "set_id", "left").select(
        "signature",
        "first",
        "weight",
        coalesce("component", "set_id").alias("component"),
        (coalesce("links", lit(0)) + col("weight") - 1).alias("links"),
    )
    clusters = with_group_aggregates(
        checkpoint(assignments),
        ["component"],
        earliest=F.min("first"),
        members=F.sum("weight"),
    )
    return candidates.join(clusters, "signature").select(
        *KEY, "earliest", "members", "links"
    )


def _find_candidates(
    corpus: Corpus, sizes: DataFrame, similarity: Similarity, set_join: SetJoin
) -> DataFrame:
    """Return documents that could meet the threshold, with the shingles they share with others.

    Documents with the same size and shared shingles have the same neighbours. If they also match
    each other, as exact duplicates do, they get the same ``signature`` and are joined as one set.
    """
    shingle_fn = partial(_hash_shingles, similarity.shingle_words)
    shared_shingles = find_repeats(
        corpus,
        shingle_fn,
        BYTES_PER_WORD,
        "hash",
        spare_earliest=False,
        sharding=similarity.sharding,
    )
    numerator, denominator = set_join.threshold.as_integer_ratio()
    can_collapse = size("tokens").cast("bigint") * (
        numerator + denominator
    ) >= 2 * numerator * col("size")
    signature_cols = ("size", "tokens", when(~can_collapse, struct(*KEY)))
    signature = array(*(xxhash64(lit(seed), *signature_cols) for seed in range(2)))
    candidates = sizes.join(shared_shingles.toDF(*KEY, "tokens"), KEY).where(
        set_join.could_match()
    )
    return candidates.withColumn("signature", signature)


def _hash_shingles(width: int, texts: pa.Array) -> Occurrences:
    """Hash each text's distinct shingles, padding short non-empty texts to ``width`` words."""
    words = Words.of(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    offsets = sizes_to_offsets(
        np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    )
    tokens = np.zeros(offsets[-1], np.uint64)
    tokens[concat_ranges(offsets[:-1], word_counts)] = words.hashes()

    text_idx, starts = window_starts(offsets, width)
    hashes = rolling_hashes(tokens, width)[starts]
    is_first = ~pd.Index(hashes + text_idx.view(np.uint64)).duplicated()
    text_idx = text_idx[is_first]
    hashes = hashes[is_first]
    return Occurrences(text_idx, np.zeros_like(text_idx), hashes, mix64(hashes))


def _count_shingles(width: int, chunk: pa.RecordBatch) -> Columns:
    sizes = np.bincount(
        _hash_shingles(width, chunk["text"]).text_no, minlength=len(chunk)
    )
    return [*chunk.select([*KEY, "doc_id"]).columns, sizes]
