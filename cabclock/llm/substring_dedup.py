"""Deduplicate word sequences using Rabin-Karp hashes of fixed-length sliding windows."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cabclock.llm.arrays import (
    MIX_MULTIPLIERS,
    from_lists,
    mix64,
    rolling_hashes,
    window_starts,
)
from cabclock.llm.corpus import KEY, Corpus
from cabclock.llm.repeats import Occurrences, ShardingConfig, find_repeats
from cabclock.llm.spans import SPANS_TYPE, merge_spans
from cabclock.llm.tables import checkpoint_result
from cabclock.llm.tasks import Columns, map_chunks
from cabclock.llm.words import BYTES_PER_WORD, Words

_RESULT_SCHEMA = f"doc_id bigint, n_words bigint, n_removed bigint, spans {SPANS_TYPE}, kept_text string"


def remove_repeated_windows(
    docs: DataFrame, window: int = 20, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier.

    An earlier occurrence is in a document with a smaller ``doc_id``, or starts at a smaller offset
    in the same document. Words are split on ASCII whitespace and compared without normalisation,
    and all windows are evaluated against the original input. Two windows are considered equal if
    two independent 64-bit rolling hashes both match.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, the maximal removed
    ``spans`` (half-open, in words) and ``kept_text``, the remaining words joined by spaces.

    Null texts are treated as empty, and texts shorter than a window keep all their words. Long
    texts are processed whole. Null ids sort last and rows with the same id are ordered by content,
    so a duplicate row counts as a later occurrence. Other columns are ignored, and empty input
    produces empty output.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    corpus = Corpus(docs)
    hash_windows = partial(_hash_windows, window)
    duplicates_df = checkpoint_result(
        corpus.spark,
        lambda: find_repeats(
            corpus,
            hash_windows,
            BYTES_PER_WORD,
            "position",
            spare_earliest=True,
            sharding=sharding,
        ),
    )
    return map_chunks(
        corpus.texts.join(duplicates_df, KEY, "left"),
        partial(_remove_duplicate_spans, window),
        _RESULT_SCHEMA,
    )


def _hash_windows(window: int, texts: pa.Array) -> Occurrences:
    words = Words.of(texts)
    word_hashes = words.hashes()
    text_idx, start = window_starts(words.bounds, window)
    hash1, hash2 = (
        rolling_hashes(word_hashes, window, base)[start] for base in MIX_MULTIPLIERS
    )
    return Occurrences(text_idx, start - words.bounds[text_idx], hash1, mix64(hash2))


def _remove_duplicate_spans(window: int, chunk: pa.RecordBatch) -> Columns:
    words = Words.of(chunk["text"])
    starts, offsets = from_lists(chunk["repeats"])
    keep_mask, n_removed, spans = merge_spans(
        words.bounds, offsets, starts, starts + window
    )
    return [
        chunk["doc_id"],
        np.diff(words.bounds),
        n_removed,
        spans,
        words.joined(keep_mask),
    ]
