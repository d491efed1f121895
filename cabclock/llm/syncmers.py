"""Extract closed syncmers from a batch of texts and match them by position.

Based on Edgar, "Syncmers are more sensitive than minimizers for selecting conserved k-mers" (2021).
A k-mer is selected as an anchor if its first or last s-mer has the minimum hash. Selection depends
only on the k-mer, so a passage has the same anchors regardless of context. Consecutive anchors are
at most k - s bytes apart, so two texts with a common substring of 2k - s - 1 bytes share an anchor.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from cabclock.llm import arrays

# One fingerprint record per anchor: the k-mer hash and the byte distance from the previous anchor.
_RECORD_DTYPE = np.dtype([("hash", ">u4"), ("gap", "u1")])
# Test this many k-mers at a time so that the data fits in the CPU cache.
_SEGMENT_SIZE = 1 << 15


class Anchors(NamedTuple):
    """Ragged arrays of anchors, grouped by text and sorted by position."""

    hash: np.ndarray
    position: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Syncmers:
    """Closed syncmer extractor and matcher, with ``k`` and ``s`` in UTF-8 bytes.

    About two in every ``k - s + 1`` k-mers are anchors.
    """

    k: int = 28
    s: int = 5

    def __post_init__(self):
        if not 1 <= self.s <= 8 or not 1 <= self.k - self.s <= 255:
            raise ValueError("Syncmers need 1 <= s <= 8 and 1 <= k - s <= 255")

    def anchors(self, texts: pa.Array) -> Anchors:
        """Return each text's anchors. A text too short for a syncmer is hashed as one anchor."""
        data, offsets = arrays.from_strings(texts)
        starts = self._closed(data)
        text_idx = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts + self.k <= offsets[text_idx + 1]
        starts = starts[in_bounds]
        counts = np.bincount(text_idx[in_bounds], minlength=len(texts))

        unanchored_idx = np.flatnonzero(counts == 0)
        insert_idx = arrays.sizes_to_offsets(counts)[unanchored_idx]
        sizes = np.insert(
            np.full(len(starts), self.k), insert_idx, np.diff(offsets)[unanchored_idx]
        )
        starts = np.insert(starts, insert_idx, offsets[unanchored_idx])
        counts = np.maximum(counts, 1)
        position = starts - np.repeat(offsets[:-1], counts)
        return Anchors(
            arrays.span_hashes(data, starts, sizes),
            position,
            arrays.sizes_to_offsets(counts),
        )

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        hashes, position, offsets = self.anchors(texts)
        gaps = np.diff(position, prepend=0)
        gaps[offsets[:-1]] = position[offsets[:-1]]
        records = np.empty(len(hashes), _RECORD_DTYPE)
        records["hash"], records["gap"] = hashes >> 32, gaps
        return arrays.to_binaries(offsets * _RECORD_DTYPE.itemsize, records.tobytes())

    def match(
        self, fingerprints: pa.Array, other_fingerprints: pa.Array
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the similarity and shared passages for each row's pair of fingerprints.

        The n-th occurrence of an anchor matches its n-th occurrence in the other text. Similarity
        is the fraction of all anchors that are matched (the Dice coefficient). A passage is a run
        of consecutive anchors matched at the same relative offset.
        """
        left = _decode_fingerprints(fingerprints)
        right = _decode_fingerprints(other_fingerprints)
        right_idx = _occurrence_keys(right).get_indexer(_occurrence_keys(left))
        matched_idx = np.flatnonzero(right_idx >= 0)
        row_idx = arrays.row_indices(left.bounds)[matched_idx]
        anchor_counts = np.maximum(np.diff(left.bounds) + np.diff(right.bounds), 1)
        similarity = (
            2 * np.bincount(row_idx, minlength=len(anchor_counts)) / anchor_counts
        )

        left_pos = left.position[matched_idx]
        right_pos = right.position[right_idx[matched_idx]]
        runs = arrays.run_offsets(
            row_idx, right_pos - left_pos, matched_idx - np.arange(len(matched_idx))
        )
        first, last = runs[:-1], runs[1:] - 1
        first, last = first[last > first], last[last > first]
        offsets = np.searchsorted(row_idx[first], np.arange(len(anchor_counts) + 1))
        length = left_pos[last] - left_pos[first] + self.k
        return similarity, arrays.to_struct_lists(
            offsets, start=left_pos[first], other_start=right_pos[first], length=length
        )

    def _closed(self, data: np.ndarray) -> np.ndarray:
        last_smer = self.k - self.s
        uint64_view = arrays.unaligned_view(data, "<u8")
        starts = [np.zeros(0, np.int64)]
        for offset in range(0, len(data) - self.k + 1, _SEGMENT_SIZE):
            hashes = arrays.mix64(
                uint64_view[offset : offset + _SEGMENT_SIZE + last_smer]
                << 8 * (8 - self.s)
            )
            min_hashes = arrays.rolling_minima(hashes, last_smer + 1)
            is_closed = min_hashes == np.minimum(
                hashes[:-last_smer], hashes[last_smer:]
            )
            starts.append(offset + np.flatnonzero(is_closed))
        return np.concatenate(starts)


def _decode_fingerprints(fingerprints: pa.Array) -> Anchors:
    data, offsets = arrays.from_strings(fingerprints)
    records = data.view(_RECORD_DTYPE)
    offsets = offsets // _RECORD_DTYPE.itemsize
    cumulative_gaps = arrays.sizes_to_offsets(records["gap"])
    position = cumulative_gaps[1:] - np.repeat(
        cumulative_gaps[offsets[:-1]], np.diff(offsets)
    )
    return Anchors(records["hash"].astype(np.int64), position, offsets)


def _occurrence_keys(anchors: Anchors) -> pd.Index:
    """Build an integer join key for each anchor from its row, hash and occurrence number."""
    keys = arrays.row_indices(anchors.bounds) << 32 | anchors.hash
    duplicate_idx = np.flatnonzero(pd.Index(keys).duplicated())
    duplicate_idx = duplicate_idx[np.argsort(keys[duplicate_idx], kind="stable")]
    occurrence_rank = arrays.concat_ranges(
        1, np.diff(arrays.run_offsets(keys[duplicate_idx]))
    )
    keys[duplicate_idx] ^= arrays.mix64(occurrence_rank).view(np.int64)
    return pd.Index(keys)
