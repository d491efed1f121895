"""Exact deduplication with counting quotient filters.

Each partition counts its text fingerprints in one filter per shard of the fingerprint space, and
the filters are then merged by shard. A text whose fingerprint occurs once is unique. Only the
remaining candidates are grouped by full text, so a fingerprint collision never drops a document.
"""

from collections.abc import Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    conv,
    count,
    lit,
    regexp_replace,
    sha2,
    shiftright,
    substring,
)

from cabclock.llm.arrays import run_offsets
from cabclock.llm.corpus import KEY, Corpus, document_identity
from cabclock.llm.quotient_filter import FILTER_SCHEMA, QuotientFilter
from cabclock.llm.tables import checkpoint, checkpoint_result, with_group_aggregates
from cabclock.llm.tasks import make_batch_builder
from cabclock.llm.words import WHITESPACE_CLASS

MAX_FINGERPRINT_BITS = 60

# Partitions with more Arrow batches than this build multiple filters per shard.
_BATCHES_PER_FILTER = 100


def find_exact_duplicates(
    docs: DataFrame,
    fingerprint_bits: int = MAX_FINGERPRINT_BITS,
    docs_per_shard: int = 500_000,
) -> DataFrame:
    """Group texts that are identical after collapsing runs of ASCII whitespace to a single space.

    For each row, returns its ``doc_id``, the ID of its group's earliest row (``keep_id``), the
    ``group_size``, whether it is that earliest row (``kept``), and the ``text_sha256`` of the
    normalised text. ``fingerprint_bits`` and ``docs_per_shard`` trade memory against compute and do
    not affect the result.

    Null text is treated as empty, and long texts are compared in full. Null IDs sort last and rows
    with the same ID are ordered by content, so exactly one row per group is kept even if rows are
    identical. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    return _group_duplicates(Corpus(docs), fingerprint_bits, docs_per_shard).drop(*KEY)


def drop_exact_duplicates(
    docs: DataFrame,
    fingerprint_bits: int = MAX_FINGERPRINT_BITS,
    docs_per_shard: int = 500_000,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all columns unchanged."""
    corpus = Corpus(docs)
    return corpus.without(
        _group_duplicates(corpus, fingerprint_bits, docs_per_shard).filter("NOT kept")
    )


def _normalise_whitespace() -> Column:
    """Collapse whitespace in ``text``, skipping single spaces to avoid a replacement per word."""
    return regexp_replace("text", rf"[{WHITESPACE_CLASS}]{{2,}}|[\x09-\x0D]", " ")


def _group_duplicates(
    corpus: Corpus, fingerprint_bits: int, docs_per_shard: int
) -> DataFrame:
    if not 1 <= fingerprint_bits <= MAX_FINGERPRINT_BITS:
        raise ValueError(f"fingerprint_bits must be from 1 to {MAX_FINGERPRINT_BITS}")
    digests = checkpoint(
        corpus.texts.select(
            *KEY, "doc_id", sha2(_normalise_whitespace(), 256).alias("text_sha256")
        )
    )

    def find_verified_groups() -> DataFrame:
        leading_bits = conv(substring("text_sha256", 1, 15), 16, 10).cast("bigint")
        fingerprint = shiftright(leading_bits, MAX_FINGERPRINT_BITS - fingerprint_bits)
        fingerprints_df = digests.select(*KEY, fingerprint.alias("fingerprint"))
        shard_bits = min(
            (digests.count() // docs_per_shard).bit_length(), fingerprint_bits
        )
        duplicates_df = checkpoint(
            _find_duplicate_fingerprints(
                fingerprints_df.select("fingerprint"), fingerprint_bits - shard_bits
            )
        )
        candidate_keys = checkpoint(
            fingerprints_df.join(duplicates_df, "fingerprint", "left_semi").select(KEY)
        )
        texts = checkpoint(
            corpus.texts.join(candidate_keys, KEY).withColumn(
                "text", _normalise_whitespace()
            )
        )
        groups = with_group_aggregates(
            texts, ["text"], earliest=F.min(document_identity()), size=count("*")
        )
        return groups.select(*KEY, "earliest", "size")

    earliest_doc = coalesce("earliest", document_identity())
    return digests.join(
        checkpoint_result(corpus.spark, find_verified_groups), KEY, "left"
    ).select(
        *KEY,
        "doc_id",
        earliest_doc["doc_id"].alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (earliest_doc == document_identity()).alias("kept"),
        "text_sha256",
    )


def _find_duplicate_fingerprints(
    fingerprints_df: DataFrame, filter_bits: int
) -> DataFrame:
    """Return fingerprints that occur more than once, sharding on the bits above ``filter_bits``."""
    schema = f"shard bigint, {FILTER_SCHEMA}"
    to_batch = make_batch_builder(schema)

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in batched(filter(len, batches), _BATCHES_PER_FILTER):
            fingerprints = np.concatenate(
                [batch["fingerprint"].to_numpy() for batch in group]
            )
            fingerprints, counts = np.unique(fingerprints, return_counts=True)
            shard_ids, low_bits = fingerprints >> filter_bits, fingerprints & (
                (1 << filter_bits) - 1
            )
            rows = [
                (
                    shard_ids[start],
                    *QuotientFilter.build(
                        low_bits[start:end], counts[start:end], filter_bits
                    ),
                )
                for start, end in pairwise(run_offsets(shard_ids))
            ]
            yield to_batch([pa.array(column) for column in zip(*rows)])

    def merge_filters(
        shard_key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        merged: list[QuotientFilter] = []
        for batch in batches:
            rows = batch.select(QuotientFilter._fields).to_pylist()
            batch_filters = [QuotientFilter(**row) for row in rows]
            merged = [QuotientFilter.merge(merged + batch_filters, filter_bits)]
        low_bits, counts = merged[0].items()
        yield pa.record_batch(
            {"fingerprint": shard_key[0].as_py() << filter_bits | low_bits[counts > 1]}
        )

    filters = fingerprints_df.mapInArrow(build_filters, schema)
    return filters.groupBy("shard").applyInArrow(merge_filters, "fingerprint bigint")
