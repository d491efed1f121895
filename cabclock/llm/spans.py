"""Merge the ranges to be removed from a batch of texts into maximal spans."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cabclock.llm.arrays import sizes_to_offsets, row_indices, to_struct_lists

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


class RemovalResult(NamedTuple):
    """``keep`` masks the retained units of all texts; the other fields have one entry per text."""

    keep: np.ndarray
    n_removed: np.ndarray
    spans: pa.Array


def merge_spans(
    text_offsets: np.ndarray,
    span_offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> RemovalResult:
    """Merge overlapping or adjacent half-open spans within each text.

    ``text_offsets`` are in units such as words or bytes. ``starts`` and ``ends`` are ragged arrays
    delimited by ``span_offsets``. They are relative to the start of their text and may be unsorted.
    """
    text_idx = row_indices(span_offsets)
    order = np.argsort(starts + text_offsets[text_idx])
    starts = starts[order] + text_offsets[text_idx]
    max_ends = np.maximum.accumulate(ends[order] + text_offsets[text_idx])

    is_break = np.ones(len(starts) + 1, bool)
    is_break[1:-1] = (starts[1:] > max_ends[:-1]) | (text_idx[1:] != text_idx[:-1])
    starts = starts[is_break[:-1]]
    ends = max_ends[is_break[1:]]
    text_idx = text_idx[is_break[:-1]]

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), text_offsets[-1:]]
    )
    merged_offsets = np.searchsorted(text_idx, np.arange(len(text_offsets)))
    text_starts = text_offsets[text_idx]
    return RemovalResult(
        np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)),
        np.diff(sizes_to_offsets(ends - starts)[merged_offsets]),
        to_struct_lists(
            merged_offsets, start=starts - text_starts, end=ends - text_starts
        ),
    )
