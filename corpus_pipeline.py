"""Build a source-weighted, tokenized training corpus from raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns. ``sf_dir`` contains ``documents.parquet`` and
``labels.parquet``. Null and empty texts form one group of exact duplicates; the retained document
has no words, so source mixing excludes it. Duplicate rows are reduced to one, and empty input
produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from cabclock.llm import bpe, exact_dedup, jaccard, mixing, queries, toxicity
from cabclock.llm.tables import checkpoint_result


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the stored documents and labels, then drop toxic documents."""
    stored_docs = queries.read_documents(spark, sf_dir)
    labels = queries.read_labels(spark, sf_dir)
    return toxicity.drop_toxic(docs, queries.fit_held_out_toxicity(stored_docs, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the earliest document."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest document in each connected component of near-duplicates.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.75.
    """
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights. A document appears at most twice, with the same ID."""
    return mixing.mix_sources(docs, mixing.cyclic_weights(docs, queries.SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids``, token count and the SHA-256 of the decoded text."""
    encoded = bpe.encode_documents(docs, queries.load_tokenizer(), round_trip=True)
    return encoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop(
        "text", "decoded"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, checkpointing each stage's output to Parquet."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
