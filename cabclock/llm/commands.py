"""CLI commands. Each reads documents from Parquet and writes to a new path.

Parameters without a default are positional arguments, and those with a default are options. If the
output path already exists, the command fails without modifying it.
"""

from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, expr

from cabclock.functions.draws import SEED
from cabclock.llm import (
    bpe,
    exact_dedup,
    fingerprints,
    jaccard,
    lm_scoring,
    mixing,
    pii,
    substring_dedup,
    suffix_dedup,
    toxicity,
)
from cabclock.llm.tokenizer import Tokenizer


def score_language(
    spark: SparkSession,
    documents: str,
    output: str,
    learn_from: str = "true",
    order: int = 5,
) -> None:
    """Score all texts with a PPM model trained on rows matching the SQL predicate LEARN_FROM."""
    docs = spark.read.parquet(documents)
    lm_scoring.score_documents(docs, expr(learn_from), order).write.parquet(output)


def fit_toxicity(
    spark: SparkSession, documents: str, model: str, labels: str = ""
) -> None:
    """Train a toxicity model, optionally also using LABELS (doc_id, toxic), and save to MODEL."""
    labels_df = spark.read.parquet(labels) if labels else None
    toxicity.fit_toxicity(spark.read.parquet(documents), labels_df).save(spark, model)


def drop_toxic(
    spark: SparkSession, documents: str, model: str, output: str, threshold: float = 0.5
) -> None:
    """Keep the rows that a saved MODEL scores below THRESHOLD."""
    classifier = toxicity.ToxicityModel.load(spark, model)
    toxicity.drop_toxic(
        spark.read.parquet(documents), classifier, threshold
    ).write.parquet(output)


def drop_exact_copies(spark: SparkSession, documents: str, output: str) -> None:
    """Deduplicate on whitespace-normalised text, keeping the earliest document in each group."""
    exact_dedup.drop_exact_duplicates(spark.read.parquet(documents)).write.parquet(
        output
    )


def drop_near_copies(
    spark: SparkSession,
    documents: str,
    output: str,
    words: int = 5,
    threshold: float = 0.75,
) -> None:
    """Drop near-duplicates (Jaccard >= THRESHOLD on WORDS-word shingles), keeping the earliest."""
    similarity = jaccard.Similarity(words, threshold)
    jaccard.drop_near_duplicates(
        spark.read.parquet(documents), similarity
    ).write.parquet(output)


def cut_repeated_bytes(
    spark: SparkSession, documents: str, output: str, length: int = 100
) -> None:
    """Remove later duplicates of LENGTH-byte substrings; write the spans and remaining bytes."""
    suffix_dedup.remove_repeated_bytes(
        spark.read.parquet(documents), length
    ).write.parquet(output)


def cut_repeated_words(
    spark: SparkSession, documents: str, output: str, window: int = 20
) -> None:
    """Remove later duplicates of WINDOW-word sequences; write the spans and remaining words."""
    docs = spark.read.parquet(documents)
    substring_dedup.remove_repeated_windows(docs, window).write.parquet(output)


def pseudonymise(
    spark: SparkSession,
    documents: str,
    key_file: str,
    output: str,
    inverse: bool = False,
) -> None:
    """Pseudonymise PII using the key in the local KEY_FILE, or restore the original values."""
    key = Path(key_file).read_text().strip()
    pii.pseudonymise(spark.read.parquet(documents), key, inverse=inverse).write.parquet(
        output
    )


def mix_sources(
    spark: SparkSession,
    documents: str,
    weights: str,
    output: str,
    share: float = 1.5,
    most_copies: int = 2,
    seed: int = SEED,
) -> None:
    """Resample the corpus to SHARE times its word count, according to WEIGHTS (source, weight)."""
    docs = spark.read.parquet(documents)
    config = mixing.MixConfig(share, most_copies, seed)
    mixing.mix_sources(docs, spark.read.parquet(weights), config).write.parquet(output)


def fingerprint(spark: SparkSession, documents: str, output: str) -> None:
    """Write each doc_id with the closed syncmers of its text."""
    fingerprints_df = fingerprints.fingerprint_documents(spark.read.parquet(documents))
    fingerprints_df.select("doc_id", "fingerprint").write.parquet(output)


def encode(
    spark: SparkSession, documents: str, tokenizer_file: str, output: str
) -> None:
    """Replace each row's text with its token_ids, using the local TOKENIZER_FILE."""
    docs = spark.read.parquet(documents)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    bpe.encode_documents(docs, tokenizer).drop("text").write.parquet(output)


def decode(spark: SparkSession, tokens: str, tokenizer_file: str, output: str) -> None:
    """Replace each row's token_ids with the decoded text."""
    decoded_df = bpe.decode_documents(
        spark.read.parquet(tokens), Tokenizer.from_file(tokenizer_file)
    )
    decoded_df.withColumn("text", col("decoded")).drop(
        "token_ids", "decoded"
    ).write.parquet(output)
