"""Document scoring with a byte-level PPM language model and a word-unigram baseline."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10, zeroifnull

from cabclock.llm.corpus import KEY, Corpus
from cabclock.llm.ppm import (
    ESCAPE_METHODS,
    MAX_ORDER,
    byte_ngrams,
    with_log_probabilities,
)
from cabclock.llm.tables import checkpoint_result
from cabclock.llm.unit_counts import count_units, sum_weights
from cabclock.llm.words import Words

_END_TOKEN = 0


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = 5,
    broadcast_limit: int = 500_000,
    escape: str = "D",
) -> DataFrame:
    """Train both models on the rows where ``is_training`` is true, then score every row.

    Texts are tokenized into ASCII-lowercased words followed by an end token. The PPM model joins
    the words with single spaces and predicts each byte from up to ``order`` preceding bytes.
    ``escape`` selects the escape probability estimator, "C" or "D". Neither model is pruned. At
    most ``broadcast_limit`` model entries are broadcast; this does not affect the result.

    Returns for each row:

    - ``doc_id``, and ``held_out`` (true if the row was excluded from training)
    - ``n_tokens`` (words plus the end token), ``n_known`` (tokens seen in training) and
      ``train_tokens`` (total tokens in the training set)
    - ``base_score``, the log10 probability under add-one smoothed word counts keyed by 64-bit hash
    - ``score``, the log10 probability under PPM, and the equivalent code length ``bits_per_byte``

    Null text is treated as empty and contains only the end token. Long texts are not truncated.
    Rows where ``is_training`` is null are held out. Rows with null or duplicate ids are trained on
    and scored normally. With no training rows, the byte distribution is uniform. Other columns are
    ignored, and empty input yields empty output.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    if escape not in ESCAPE_METHODS:
        raise ValueError(f"escape must be one of {list(ESCAPE_METHODS)}")
    training_flag = coalesce(is_training, lit(False)).alias("is_training")
    corpus = Corpus(docs.select("doc_id", "text", training_flag))
    texts = corpus.rows.withColumn("is_training", corpus.column("is_training")).drop(
        "row"
    )

    spark = corpus.spark
    word_scores = checkpoint_result(spark, lambda: _word_scores(texts, broadcast_limit))
    byte_scores = checkpoint_result(
        spark, lambda: _byte_scores(texts, order, escape, broadcast_limit)
    )
    metadata = texts.select(*KEY, "doc_id", (~col("is_training")).alias("held_out"))
    return metadata.join(word_scores, KEY).join(byte_scores, KEY).drop(*KEY)


def _word_scores(texts: DataFrame, broadcast_limit: int) -> DataFrame:
    counts = count_units(texts, _tokenize)
    train_count = col("learned")
    train_tokens, vocab_size = counts.agg(
        zeroifnull(F.sum(train_count)), count_if(train_count > 0)
    ).first()
    weights = {
        "n_tokens": lit(1.0),
        "n_known": (train_count > 0).cast("double"),
        "base_score": log10((train_count + 1) / (train_tokens + vocab_size + 1)),
    }
    sums = sum_weights(
        texts, _tokenize, counts.withColumns(weights), list(weights), broadcast_limit
    )
    return sums.select(
        *KEY,
        col("n_tokens").cast("bigint"),
        col("n_known").cast("bigint"),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
    )


def _byte_scores(
    texts: DataFrame, order: int, escape: str, broadcast_limit: int
) -> DataFrame:
    ngram_fn = partial(_extract_byte_ngrams, order)
    log_probs = checkpoint_result(
        texts.sparkSession,
        lambda: with_log_probabilities(count_units(texts, ngram_fn), order, escape),
    )
    log_probs = log_probs.withColumn("symbols", lit(1.0))
    sums = sum_weights(
        texts, ngram_fn, log_probs, ["log10", "symbols"], broadcast_limit
    )
    bits_per_byte = -math.log2(10) * col("log10") / col("symbols")
    return sums.select(
        *KEY, col("log10").alias("score"), bits_per_byte.alias("bits_per_byte")
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    tokens = np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_TOKEN)
    return tokens, words.bounds + np.arange(len(words.bounds))


def _extract_byte_ngrams(order: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return byte_ngrams(order, Words.of(pc.ascii_lower(texts)).joined())
