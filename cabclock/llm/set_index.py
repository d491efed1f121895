"""Set similarity join against one indexed block, using set relations to skip redundant work.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity join"
(2017). *Index skipping*: a token's posting list is split into runs of equal-sized sets, ordered by
the token's position in them, so the first entry that fails the position filter ends the run.
*Answer skipping*: a set that is very similar to an earlier one reuses that set's overlap counts and
adjusts them for the few tokens in which the two differ.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa

from cabclock.llm.arrays import (
    sizes_to_offsets,
    from_lists,
    concat_ranges,
    row_indices,
    run_offsets,
)


class Sets(NamedTuple):
    """A columnar batch of token sets.

    ``tokens`` is a ragged array, ordered rarest first, that omits tokens unique to one set.
    ``sizes`` counts all tokens, and ``weights`` counts the documents each set represents.
    """

    ids: np.ndarray
    sizes: np.ndarray
    weights: np.ndarray
    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Self:
        """Build from an Arrow table, sorted so that sets with the same ``family`` are adjacent."""
        table = table.sort_by([("family", "ascending"), ("size", "ascending")])
        columns = (table[name].to_numpy() for name in ("set_id", "size", "weight"))
        return cls(*columns, *from_lists(table["tokens"].combine_chunks()))


class SetIndex:
    def __init__(self, sets: Sets, threshold: Fraction):
        self.sets, self.threshold = sets, threshold
        self._codes, vocabulary = pd.factorize(sets.tokens)
        self._vocabulary = pd.Index(vocabulary)
        self._is_marked = np.zeros(len(vocabulary), bool)

        set_idx = row_indices(sets.bounds)
        size = sets.sizes[set_idx]
        position = size - (sets.bounds[set_idx + 1] - np.arange(len(set_idx)))
        order = np.lexsort((position, size, self._codes))
        code = self._codes[order]
        size = size[order]
        position = position[order]
        self._holders = set_idx[order]
        self._lists = np.searchsorted(code, np.arange(len(vocabulary) + 1))
        self._runs = run_offsets(code, size)
        self._run_sizes = size[self._runs[:-1]]
        self._runs_of_list = np.searchsorted(self._runs, self._lists)
        self._run_and_position = row_indices(self._runs) << 32 | position

    def partners(self, probes: Sets) -> Iterator[np.ndarray]:
        """For each probe, yield the similar indexed sets that precede it in (size, id) order."""
        all_codes = self._vocabulary.get_indexer(probes.tokens)
        all_indices = np.arange(len(self.sets.ids))
        base, base_overlaps = np.zeros(0, np.int64), None
        for set_id, size, codes in zip(
            probes.ids, probes.sizes, np.split(all_codes, probes.bounds[1:-1])
        ):
            known_codes = codes[codes >= 0]
            added = known_codes[~self._among(known_codes, base)]
            removed = base[~self._among(base, known_codes)]
            if 2 * (len(added) + len(removed)) < len(known_codes):
                if base_overlaps is None:
                    base_overlaps = self._overlaps_with_all(base)
                candidates = all_indices
                overlaps = base_overlaps + self._overlaps_with_all(added)
                overlaps -= self._overlaps_with_all(removed)
            else:
                candidates = self._candidates(codes, size)
                overlaps = self._overlaps_with(known_codes, candidates)
                base, base_overlaps = known_codes, None
            sizes = self.sets.sizes[candidates]
            precedes = (sizes < size) | (
                (sizes == size) & (self.sets.ids[candidates] < set_id)
            )
            yield candidates[precedes & (overlaps >= self._needed(size, sizes))]

    def _needed(self, size: int, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for sets of these sizes to meet the Jaccard threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-numerator * (size + sizes) // (numerator + denominator))

    def _candidates(self, codes: np.ndarray, size: int) -> np.ndarray:
        """Return the indexed sets that pass the prefix, length and position filters."""
        numerator, denominator = self.threshold.as_integer_ratio()
        remaining = np.arange(len(codes), 0, -1)
        in_prefix = (codes >= 0) & (remaining * denominator >= size * numerator)
        codes = codes[in_prefix]
        remaining = remaining[in_prefix]

        counts = self._runs_of_list[codes + 1] - self._runs_of_list[codes]
        runs = concat_ranges(self._runs_of_list[codes], counts)
        sizes = self._run_sizes[runs]
        min_overlap = self._needed(size, sizes)
        is_feasible = (sizes <= size) & (
            min_overlap <= np.minimum(sizes, np.repeat(remaining, counts))
        )
        runs = runs[is_feasible]
        last_position = (sizes - min_overlap)[is_feasible]
        ends = np.searchsorted(
            self._run_and_position, runs << 32 | last_position, "right"
        )
        return np.unique(
            self._holders[concat_ranges(self._runs[runs], ends - self._runs[runs])]
        )

    def _among(self, codes: np.ndarray, other_codes: np.ndarray) -> np.ndarray:
        self._is_marked[other_codes] = True
        is_member = self._is_marked[codes]
        self._is_marked[other_codes] = False
        return is_member

    def _overlaps_with(self, codes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        starts = self.sets.bounds[candidates]
        lengths = self.sets.bounds[candidates + 1] - starts
        hits = self._among(self._codes[concat_ranges(starts, lengths)], codes)
        return np.diff(sizes_to_offsets(hits)[sizes_to_offsets(lengths)])

    def _overlaps_with_all(self, codes: np.ndarray) -> np.ndarray:
        postings = concat_ranges(
            self._lists[codes], self._lists[codes + 1] - self._lists[codes]
        )
        return np.bincount(self._holders[postings], minlength=len(self.sets.ids))


def join_block(indexed: Sets, probes: Sets, threshold: Fraction) -> list[np.ndarray]:
    """Return each matched set's id, its local component's minimum id and its matches' total weight.

    Matching pairs are merged into a union-find forest as they are found.
    """
    ids, nodes = np.unique(
        np.concatenate([indexed.ids, probes.ids]), return_inverse=True
    )
    parent = np.arange(len(ids))
    match_weights = np.zeros(len(ids), np.int64)

    def find_roots(members: np.ndarray) -> np.ndarray:
        while not np.array_equal(ancestors := parent[members], members):
            members = ancestors
        return members

    matches_by_probe = SetIndex(indexed, threshold).partners(probes)
    for node, weight, matches in zip(
        nodes[len(indexed.ids) :], probes.weights, matches_by_probe
    ):
        if len(matches):
            match_weights[node] += indexed.weights[matches].sum()
            match_weights[nodes[matches]] += weight
            members = np.append(nodes[matches], node)
            roots = find_roots(members)
            parent[roots] = parent[members] = roots.min()
    matched = np.flatnonzero(match_weights)
    return [ids[matched], ids[find_roots(matched)], match_weights[matched]]
