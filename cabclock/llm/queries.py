"""Predefined queries that run the corpus operators with production settings.

``data_dir`` contains ``documents.parquet`` (``doc_id``, ``text``, ``source``) and ``labels.parquet``
(``doc_id``, ``toxic``). Rewritten texts are reported as digests, which is enough to audit a run.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, array_join, col, crc32, sha2, size

from cabclock.llm import bpe, exact_dedup, jaccard, lm_scoring, mixing, pii, toxicity
from cabclock.llm.substring_dedup import remove_repeated_windows
from cabclock.llm.suffix_dedup import remove_repeated_bytes
from cabclock.llm.tokenizer import Tokenizer
from cabclock.sources.inputs import table_path

SOURCE_WEIGHTS = (3, 1, 2)
TOKENIZER_FILE = "word_bpe_49k.json"

PSEUDONYM_KEY_CONF = "spark.cabclock.pseudonym.secret"
# Insecure default: anyone can reverse pseudonyms generated with this key.
_DEMO_KEY = "for trying out only"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels"))


def load_tokenizer(directory: str | None = None) -> Tokenizer:
    """Load the production tokenizer from ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return Tokenizer.from_file(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership by a ``doc_id`` hash any engine can reproduce. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def fit_held_out_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Fit a toxicity model, holding out the texts and labels of the first of five folds."""
    return toxicity.fit_toxicity(
        docs.filter(~in_fold(0, 5)), labels.filter(~in_fold(0, 5))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's predictability for ranking or filtering; one of seven folds is held out."""
    return lm_scoring.score_documents(read_documents(spark, data_dir), ~in_fold(2, 7))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by at least 75% Jaccard similarity on five-word shingles."""
    return jaccard.find_near_duplicates(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text for toxicity. Use the ``held_out`` rows to evaluate the model."""
    docs = read_documents(spark, data_dir)
    model = fit_held_out_toxicity(docs, read_labels(spark, data_dir))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and return per-document stats."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_words_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows, keeping first occurrences, and return per-document stats."""
    return remove_repeated_windows(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    encoded = bpe.encode_documents(docs, load_tokenizer(), round_trip=True)
    ids = array_join(col("token_ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2(ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words to sample per document for a mix of 150% of the corpus, capped at two epochs."""
    docs = read_documents(spark, data_dir)
    return mixing.plan_mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each text. Set ``PSEUDONYM_KEY_CONF`` for production use."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, _DEMO_KEY)
    return pii.pseudonymise(read_documents(spark, data_dir), key).select(
        "doc_id", "text", "n_replaced", array_distinct("replaced.kind").alias("kinds")
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates after whitespace normalisation and mark the one to keep per group."""
    return exact_dedup.find_exact_duplicates(read_documents(spark, data_dir))
