"""Removing repeated byte strings with a suffix array that is built bucket by bucket.

Only a suffix's first ``length`` bytes, its *head*, decide whether it is a repeat. Its bucket is
chosen by the head's *anchor*, the least hash of any of its substrings of a shorter, fixed size. So
suffixes with equal heads meet, and since neighbouring suffixes mostly have the same anchor, they
travel together as one *piece* of text.

1. Anchors are counted. A piece whose anchor occurs nowhere else has no repeat and is not shipped.
2. Pieces that are equal byte for byte are combined, so a passage is sorted once however hot it is.
3. The pieces of an anchor that would overfill a bucket are cut again, by longer anchors.
4. Each bucket's suffixes are sorted with a difference cover, and of every run of equal heads all
   but the earliest are removed.

Hashes only bring suffixes together. Every removal rests on a comparison of the bytes.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    flatten,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from cabclock.llm import arrays
from cabclock.llm.corpus import KEY, KEY_SCHEMA, Corpus
from cabclock.llm.difference_cover import sorted_suffix_blocks
from cabclock.llm.repeats import Occurrences, ShardingConfig, find_repeats
from cabclock.llm.spans import SPANS_TYPE, merge_spans
from cabclock.llm.tables import checkpoint, checkpoint_result, with_group_aggregates
from cabclock.llm.tasks import Columns, make_batch_builder, map_chunks

_PIECES_SCHEMA = (
    f"{KEY_SCHEMA}, start bigint, anchor bigint, echoes boolean, text binary"
)
_SPAN_SCHEMA = f"{KEY_SCHEMA}, start bigint, end bigint"
_RESULT_SCHEMA = f"doc_id bigint, n_bytes bigint, n_removed bigint, spans {SPANS_TYPE}, kept_bytes binary"

_PIECE_SUFFIXES = 1024
# Compute anchors for this many suffixes at a time so that the data fits in the CPU cache.
_SEGMENT_SIZE = 1 << 15


class _Pieces(NamedTuple):
    """``echoes`` flags pieces whose anchor recurs within them, indicating possible self-repeats."""

    text_no: np.ndarray
    start: np.ndarray
    suffixes: np.ndarray
    anchor: np.ndarray
    echoes: np.ndarray


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 100,
    bucket_bytes: int = 1 << 20,
    sharding: ShardingConfig = ShardingConfig(passes=1),
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that also occurs earlier.

    An earlier occurrence is in a document with a smaller ``doc_id``, or starts at a smaller offset
    in the same document. Substrings may overlap but never cross documents, and all are evaluated
    against the original input. ``bucket_bytes`` controls how much text a task sorts at once; it
    does not affect the result.

    Returns one row per input row with ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed
    ``spans`` (half-open, in bytes) and ``kept_bytes``, which is binary because a span boundary may
    split a multi-byte character.

    Null texts are treated as empty, and texts shorter than ``length`` are unchanged. Long texts are
    processed whole. Null ids sort last and rows with the same id are ordered by content, so a
    duplicate row counts as a later occurrence. Other columns are ignored, and empty input produces
    empty output.
    """
    if length < 3:
        raise ValueError("length must be at least 3")
    corpus, anchor_size = Corpus(docs), length // 3

    def find_spans_by_document() -> DataFrame:
        find_anchors = partial(_anchor_occurrences, length, anchor_size)
        spacing = (length - anchor_size) / 2
        repeats_df = find_repeats(
            corpus,
            find_anchors,
            spacing,
            "position",
            spare_earliest=False,
            sharding=sharding,
        )
        texts = corpus.texts.join(repeats_df, KEY).withColumn("start", lit(0))
        spans_df = _find_duplicate_spans(texts, length, anchor_size, bucket_bytes)
        return spans_df.groupBy(KEY).agg(
            flatten(collect_list(array("start", "end"))).alias("limits")
        )

    duplicates_df = checkpoint_result(corpus.spark, find_spans_by_document)
    return map_chunks(
        corpus.texts.join(duplicates_df, KEY, "left"),
        _remove_duplicate_spans,
        _RESULT_SCHEMA,
    )


def _find_duplicate_spans(
    texts: DataFrame, length: int, anchor_size: int, bucket_bytes: int
) -> DataFrame:
    """Find duplicate spans in ``texts``, each of which begins at byte ``start`` of its document."""
    pieces_df = checkpoint(
        map_chunks(texts, partial(_emit_pieces, length, anchor_size), _PIECES_SCHEMA)
    )
    position = struct(*KEY, "start")
    size = octet_length("text")
    distinct_df = checkpoint(
        pieces_df.groupBy("anchor", "text").agg(
            F.min(position).alias("earliest"), F.max("echoes").alias("echoes")
        )
    )
    spans_df = pieces_df.select(*KEY, "start", (col("start") + size).alias("end"))
    duplicates_df = checkpoint(
        spans_df.join(distinct_df.select("earliest.*"), [*KEY, "start"], "left_anti")
    )

    candidates_df = checkpoint(
        with_group_aggregates(distinct_df, ["anchor"], load=F.sum(size))
        .filter((col("load") > size) | col("echoes"))
        .withColumn("crowded", (col("load") > bucket_bytes) & lit(anchor_size < length))
        .select("earliest.*", "anchor", "text", "crowded")
    )
    bytes_by_skew_flag = dict(
        candidates_df.groupBy("crowded").agg(F.sum(size)).collect()
    )
    if False in bytes_by_skew_flag:
        n_buckets = bytes_by_skew_flag[False] // bucket_bytes + 1
        duplicates_df = duplicates_df.union(
            _sort_buckets(candidates_df.filter("NOT crowded"), length, n_buckets)
        )
    if True in bytes_by_skew_flag:
        next_anchor_size = length - (length - anchor_size) // 3
        duplicates_df = duplicates_df.union(
            _find_duplicate_spans(
                candidates_df.filter("crowded"), length, next_anchor_size, bucket_bytes
            )
        )
    return duplicates_df


def _sort_buckets(pieces_df: DataFrame, length: int, n_buckets: int) -> DataFrame:
    to_batch = make_batch_builder(_SPAN_SCHEMA)

    def find_bucket_duplicates(bucket: pa.Table) -> pa.Table:
        return pa.table(to_batch(_find_duplicate_suffixes(bucket, length)))

    # Sorting is expensive for its input size, so fix the partition count to prevent AQE coalescing.
    n_partitions = min(
        n_buckets, int(pieces_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    bucketed_df = pieces_df.withColumn(
        "bucket", pmod(xxhash64("anchor"), lit(n_buckets))
    )
    return (
        bucketed_df.repartition(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(find_bucket_duplicates, _SPAN_SCHEMA)
    )


def _find_duplicate_suffixes(bucket: pa.Table, length: int) -> Columns:
    """Return the spans covered by duplicate suffixes in a bucket.

    Pieces are concatenated in corpus order, so a smaller offset means an earlier occurrence.
    """
    bucket = bucket.sort_by([(name, "ascending") for name in (*KEY, "start")])
    data, offsets = arrays.from_strings(bucket["text"].combine_chunks())
    prefixes = arrays.unaligned_view(data, f"S{length}")
    is_duplicate = np.zeros(len(data), bool)
    for block in sorted_suffix_blocks(data, arrays.window_starts(offsets, length)[1]):
        is_duplicate[block] = True
        is_duplicate[
            np.minimum.reduceat(block, arrays.run_offsets(prefixes[block])[:-1])
        ] = False

    duplicate_idx = np.flatnonzero(is_duplicate)
    runs = arrays.run_offsets(duplicate_idx - np.arange(len(duplicate_idx)))
    run_starts = duplicate_idx[runs[:-1]]
    piece_idx = np.searchsorted(offsets, run_starts, "right") - 1
    sort_key, tiebreaker, start = (
        bucket[name].to_numpy()[piece_idx] for name in (*KEY, "start")
    )
    start = start + run_starts - offsets[piece_idx]
    return [sort_key, tiebreaker, start, start + np.diff(runs) - 1 + length]


def _find_anchor_changes(
    data: np.ndarray, length: int, anchor_size: int
) -> list[np.ndarray]:
    """Return anchor change positions, the new anchors, and anchor recurrence positions.

    An anchor recurs when it slides out of the prefix but another occurrence keeps it the minimum.
    """
    parts = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for offset in range(0, len(data) - length + 1, _SEGMENT_SIZE):
        hashes = arrays.rolling_hashes(
            data[offset : offset + _SEGMENT_SIZE + length], anchor_size
        )
        min_hashes = arrays.rolling_minima(hashes, length - anchor_size + 1)
        is_unchanged = min_hashes[1:] == min_hashes[:-1]
        changes = np.flatnonzero(np.append(offset == 0, ~is_unchanged))
        recurrences = np.flatnonzero(
            is_unchanged & (hashes[: len(is_unchanged)] == min_hashes[:-1])
        )
        parts.append((offset + changes, min_hashes[changes], offset + recurrences))
    return [np.concatenate(column) for column in zip(*parts)]


def _split_into_pieces(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_size: int
) -> _Pieces:
    """Split each text's suffixes into pieces. Split points are independent of adjacent texts."""
    changes, anchors, recurrences = _find_anchor_changes(data, length, anchor_size)
    ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    splits = np.sort(np.concatenate([changes, offsets, ends]))
    text_idx = np.searchsorted(offsets[:-1], splits[:-1], "right") - 1
    sizes = np.where(splits[:-1] < ends[text_idx], np.diff(splits), 0)

    n_pieces = -(-sizes // _PIECE_SUFFIXES)
    start = (
        np.repeat(splits[:-1], n_pieces)
        + arrays.concat_ranges(0, n_pieces) * _PIECE_SUFFIXES
    )
    end = np.minimum(start + _PIECE_SUFFIXES, np.repeat(splits[1:], n_pieces))
    text_idx = np.repeat(text_idx, n_pieces)
    anchor = anchors[np.searchsorted(changes, start, "right") - 1]
    has_recurrence = np.searchsorted(recurrences, start) < np.searchsorted(
        recurrences, end - 1
    )
    return _Pieces(
        text_idx, start - offsets[text_idx], end - start, anchor, has_recurrence
    )


def _anchor_occurrences(length: int, anchor_size: int, texts: pa.Array) -> Occurrences:
    """Return one anchor occurrence per piece, or two if the anchor recurs within the piece."""
    pieces = _split_into_pieces(*arrays.from_strings(texts), length, anchor_size)
    fields = (pieces.text_no, pieces.start, pieces.anchor, arrays.mix64(pieces.anchor))
    return Occurrences(*(np.repeat(field, 1 + pieces.echoes) for field in fields))


def _emit_pieces(length: int, anchor_size: int, chunk: pa.RecordBatch) -> Columns:
    """Return pieces with their bytes, filtered to the start positions in ``repeats`` if present."""
    data, offsets = arrays.from_strings(chunk["text"])
    pieces = _split_into_pieces(data, offsets, length, anchor_size)
    if "repeats" in chunk.column_names:
        starts, list_offsets = arrays.from_lists(chunk["repeats"])
        repeat_starts = starts + offsets[arrays.row_indices(list_offsets)]
        piece_idx = np.searchsorted(
            pieces.start + offsets[pieces.text_no], repeat_starts
        )
        pieces = _Pieces(*(field[piece_idx] for field in pieces))

    byte_starts = pieces.start + offsets[pieces.text_no]
    byte_ends = byte_starts + pieces.suffixes + length - 1
    buffer = data.tobytes()
    texts = pa.array(
        [buffer[a:b] for a, b in zip(byte_starts.tolist(), byte_ends.tolist())],
        pa.binary(),
    )
    sort_key, tiebreaker, text_start = (
        chunk[name].to_numpy()[pieces.text_no] for name in (*KEY, "start")
    )
    return [
        sort_key,
        tiebreaker,
        text_start + pieces.start,
        pieces.anchor.view(np.int64),
        pieces.echoes,
        texts,
    ]


def _remove_duplicate_spans(chunk: pa.RecordBatch) -> Columns:
    data, offsets = arrays.from_strings(chunk["text"])
    endpoints, list_offsets = arrays.from_lists(chunk["limits"])
    keep_mask, n_removed, spans = merge_spans(
        offsets, list_offsets // 2, endpoints[::2], endpoints[1::2]
    )
    kept_bytes = arrays.to_binaries(
        offsets - arrays.sizes_to_offsets(n_removed), data[keep_mask]
    )
    return [chunk["doc_id"], np.diff(offsets), n_removed, spans, kept_bytes]
