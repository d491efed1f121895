"""Vectorised byte-pair encoding (BPE) using speculative tokenization and verification.

A token sequence is the BPE encoding of its bytes if and only if every token and every adjacent
pair encodes to itself. Greedy longest match therefore proposes the tokens, all pairs are verified
in one batch, and only words with an invalid pair fall back to step-by-step merging.

Words are ragged arrays of *symbols*: base tokens that are not produced by any merge.
"""

import heapq

import numpy as np
import pandas as pd

from cabclock.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    row_indices,
    run_offsets,
)

# The longest word sets a batch's iteration count, so words over this length are handled separately.
_LONG_WORD = 64
_NO_MERGE = np.iinfo(np.int32).max


class Merges:
    """BPE merge table, where ``left[rank]`` and ``right[rank]`` merge into ``merged[rank]``."""

    def __init__(
        self, left: np.ndarray, right: np.ndarray, merged: np.ndarray, vocab_size: int
    ):
        rank = np.arange(len(merged))
        self._left = left
        self._right = right
        self._merged = merged
        self._pairs = pd.Index(left << 32 | right)
        self._born = np.full(vocab_size, -1)
        self._born[merged] = rank
        max_part_rank = np.maximum(self._born[left], self._born[right])
        if (self._born[merged] != rank).any() or (max_part_rank >= rank).any():
            raise ValueError(
                "Each token must come from one merge, after those that make its parts"
            )
        self._edges, self._node_tokens = self._trie()

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words and return their tokens and per-word offsets."""
        token_at = self.speculate(symbols, offsets)
        starts = np.flatnonzero(token_at >= 0)
        tokens = token_at[starts]
        word_idx = row_indices(np.searchsorted(starts, offsets))
        pair_starts = np.flatnonzero(word_idx[1:] == word_idx[:-1])
        pair_idx, pairs = pd.factorize(
            tokens[pair_starts] << 32 | tokens[pair_starts + 1]
        )
        is_valid = self.are_compatible(pairs >> 32, pairs & 0xFFFFFFFF)[pair_idx]

        invalid_words = pd.unique(word_idx[pair_starts[~is_valid]])
        sizes = np.diff(offsets)[invalid_words]
        fallback_pos = concat_ranges(offsets[invalid_words], sizes)
        token_at[fallback_pos] = self.merge_exactly(
            symbols[fallback_pos], sizes_to_offsets(sizes)
        )
        starts = np.flatnonzero(token_at >= 0)
        return token_at[starts], np.searchsorted(starts, offsets)

    def speculate(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run greedy longest match and return the token starting at each position, or -1.

        Long words are split into slices, whose boundaries are verified like other token boundaries.
        """
        token_at = np.full(len(symbols), -1)
        n_slices = -(-np.diff(offsets) // _LONG_WORD)
        start = (
            np.repeat(offsets[:-1], n_slices) + concat_ranges(0, n_slices) * _LONG_WORD
        )
        end = np.append(start[1:], offsets[-1])
        while len(start):
            token_at[start], match_end = symbols[start], start + 1
            active = np.flatnonzero(match_end < end)
            node = symbols[start[active]]
            pos = match_end[active]
            while len(active):
                edge = self._edges.get_indexer(node << 32 | symbols[pos])
                node, pos = edge + len(self._born), pos + 1
                token = np.where(edge >= 0, self._node_tokens[edge], -1)
                matched = np.flatnonzero(token >= 0)
                token_at[start[active[matched]]], match_end[active[matched]] = (
                    token[matched],
                    pos[matched],
                )
                can_extend = (edge >= 0) & (pos < end[active])
                active = active[can_extend]
                node = node[can_extend]
                pos = pos[can_extend]
            start = match_end[match_end < end]
            end = end[match_end < end]
        return token_at

    def are_compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether encoding each token pair's bytes preserves the boundary between the tokens.

        Merges adjacent to the boundary are undone in reverse rank order. A pair is invalid if, at
        any step, the two boundary tokens would have merged before the most recently undone merge.
        """
        is_valid = np.ones(len(left), bool)
        pending = np.arange(len(left))
        rank_limit = np.full(len(left), _NO_MERGE)
        while len(pending):
            crosses_boundary = self._ranks(left, right) < rank_limit
            is_valid[pending[crosses_boundary]] = False
            unresolved = ~crosses_boundary & (
                np.maximum(self._born[left], self._born[right]) >= 0
            )
            pending = pending[unresolved]
            left = left[unresolved]
            right = right[unresolved]
            left_rank = self._born[left]
            right_rank = self._born[right]
            undo_left = left_rank > right_rank
            # Ties merge left to right, so a cross-boundary merge precedes the right token's merge.
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._right[left_rank], left)
            right = np.where(undo_left, right, self._left[right_rank])
        return is_valid

    def merge_exactly(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Repeatedly merge each word's leftmost lowest-rank pair. Same format as ``speculate``."""
        token_at = np.full(len(symbols), -1)
        sizes = np.diff(offsets)
        for word_idx in np.flatnonzero(sizes > _LONG_WORD):
            word = slice(*offsets[word_idx : word_idx + 2])
            token_at[word] = self._merge_long_word(symbols[word])

        word_idx = row_indices(offsets)
        pos = np.flatnonzero((sizes <= _LONG_WORD)[word_idx])
        tokens, word_idx = symbols[pos], word_idx[pos]
        rank = np.full(len(pos), _NO_MERGE)
        stale = np.arange(len(pos))
        while len(pos):
            rank[stale] = _NO_MERGE
            stale = stale[stale + 1 < len(pos)]
            stale = stale[word_idx[stale] == word_idx[stale + 1]]
            rank[stale] = self._ranks(tokens[stale], tokens[stale + 1])

            word_offsets = run_offsets(word_idx)
            best = np.minimum.reduceat(
                rank << 32 | np.arange(len(pos)), word_offsets[:-1]
            )
            can_merge = best >> 32 < _NO_MERGE
            active = np.repeat(can_merge, np.diff(word_offsets))
            pair_starts = best[can_merge] & 0xFFFFFFFF
            token_at[pos[~active]] = tokens[~active]
            tokens[pair_starts], active[pair_starts + 1] = (
                self._merged[rank[pair_starts]],
                False,
            )
            rank[pair_starts] = rank[pair_starts - 1] = -1
            pos = pos[active]
            tokens = tokens[active]
            word_idx = word_idx[active]
            rank = rank[active]
            stale = np.flatnonzero(rank < 0)
        return token_at

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rank = self._pairs.get_indexer(left << 32 | right)
        return np.where(rank < 0, _NO_MERGE, rank)

    def _merge_long_word(self, symbols: np.ndarray) -> list[int]:
        size = len(symbols)
        tokens = [*symbols.tolist(), -1]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 2))
        heap: list[tuple[int, int, int]] = []

        def get_pair(pos: int) -> int:
            return tokens[pos] << 32 | tokens[next_pos[pos]]

        def push_candidate(pos: int) -> None:
            if pos >= 0 and (pair := get_pair(pos)) in self._pairs:
                heapq.heappush(heap, (self._pairs.get_loc(pair), pos, pair))

        for pos in range(size):
            push_candidate(pos)
        while heap:
            rank, pos, pair = heapq.heappop(heap)
            if get_pair(pos) == pair:
                right_pos = next_pos[pos]
                tokens[pos], tokens[right_pos] = int(self._merged[rank]), -1
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return tokens[:-1]

    def _trie(self) -> tuple[pd.Index, np.ndarray]:
        """Build a trie of the tokens that encode to themselves.

        Returns the edges, keyed by (node, symbol), and the token at each edge's target node. A
        symbol's node id is its token id; an edge's target is the vocabulary size plus its index.
        """
        token_symbols = {
            token: [token] for token in np.flatnonzero(self._born < 0).tolist()
        }
        merged_tokens = self._merged.tolist()
        for token, left, right in zip(
            merged_tokens, self._left.tolist(), self._right.tolist()
        ):
            token_symbols[token] = token_symbols[left] + token_symbols[right]
        offsets = sizes_to_offsets(
            [len(token_symbols[token]) for token in merged_tokens]
        )
        symbols = np.array(
            [symbol for token in merged_tokens for symbol in token_symbols[token]],
            np.int64,
        )
        is_stable = self.merge_exactly(symbols, offsets)[offsets[:-1]] == self._merged

        edges: dict[int, int] = {}
        terminal_edges = []
        for token in self._merged[is_stable].tolist():
            node, *suffix = token_symbols[token]
            for symbol in suffix:
                node = len(self._born) + edges.setdefault(
                    node << 32 | symbol, len(edges)
                )
            terminal_edges.append(node - len(self._born))
        node_tokens = np.full(len(edges) + 1, -1)
        node_tokens[terminal_edges] = self._merged[is_stable]
        return pd.Index(list(edges), np.int64), node_tokens
