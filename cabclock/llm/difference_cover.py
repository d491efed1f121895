"""Blockwise suffix sorting with a difference cover.

Based on Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). Suffixes whose
position modulo the period is in the cover are sampled and ranked once. For any two positions, some
shift smaller than the period moves both into the sample. Two suffixes that share a prefix of one
period can therefore be ordered by comparing two ranks, however long their common prefix is.
"""

from collections.abc import Iterator

import numpy as np

from cabclock.llm.arrays import unaligned_view, row_indices, run_offsets

# Every remainder modulo the period is the difference of two members of the cover.
PERIOD = 32
COVER = (0, 1, 2, 3, 7, 11, 19)

_BLOCK_SUFFIXES = 100_000

_IN_COVER = np.isin(np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, COVER)
_SHIFT = (_IN_COVER[:, None] & _IN_COVER[None, :]).argmax(axis=2)


def sorted_suffix_blocks(
    data: np.ndarray, suffixes: np.ndarray, block_size: int = _BLOCK_SUFFIXES
) -> Iterator[np.ndarray]:
    """Yield the given start positions in sorted suffix order, one block at a time.

    Suffixes with the same first two bytes are in the same block. A sentinel byte of 1 is appended
    to the data so that all suffixes are distinct despite zero padding.
    """
    data = np.append(data, np.uint8(1))
    prefixes = unaligned_view(data, f"S{PERIOD}")
    ranks = _sample_ranks(prefixes, len(data))

    bucket_keys = unaligned_view(data, ">u2")[suffixes].astype(np.uint16)
    order = np.argsort(bucket_keys, kind="stable")
    bucket_keys = bucket_keys[order]
    suffixes = suffixes[order]
    block_starts = np.unique(np.searchsorted(bucket_keys, bucket_keys[::block_size]))
    for block in np.split(suffixes, block_starts[1:]):
        block = block[np.argsort(prefixes[block], kind="stable")]
        _break_ties(block, run_offsets(prefixes[block]), ranks)
        yield block


def _find_unresolved_ties(
    indices: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices in runs of length two or more, and the new offsets of those runs."""
    run_ids = row_indices(offsets)
    is_tied = np.diff(offsets)[run_ids] > 1
    return indices[is_tied], run_offsets(run_ids[is_tied])


def _sample_ranks(prefixes: np.ndarray, size: int) -> np.ndarray:
    """Return 1-based ranks of sampled suffixes by prefix doubling; 0 elsewhere and past the end."""
    sample = np.add.outer(np.arange(0, size, PERIOD), COVER).ravel()
    sample = sample[sample < size]
    sample = sample[np.argsort(prefixes[sample], kind="stable")]
    ranks = np.zeros(size + PERIOD, np.int32)

    indices = np.arange(len(sample))
    offsets = run_offsets(prefixes[sample])
    prefix_len = PERIOD
    while len(indices):
        ranks[sample[indices]] = np.repeat(indices[offsets[:-1]], np.diff(offsets)) + 1
        indices, offsets = _find_unresolved_ties(indices, offsets)
        tied_suffixes = sample[indices]
        sort_key = (
            row_indices(offsets) << 32
            | ranks[np.minimum(tied_suffixes + prefix_len, size)]
        )
        order = np.argsort(sort_key)
        sample[indices] = tied_suffixes[order]
        offsets = run_offsets(sort_key[order])
        prefix_len = 2 * prefix_len
    return ranks


def _break_ties(block: np.ndarray, offsets: np.ndarray, ranks: np.ndarray) -> None:
    """Sort runs of suffixes sharing a ``PERIOD``-byte prefix with an in-place vectorised quicksort."""
    rng = np.random.default_rng(0)
    indices, offsets = _find_unresolved_ties(np.arange(len(block)), offsets)
    while len(indices):
        tied_suffixes = block[indices]
        run_ids = row_indices(offsets)
        pivot = tied_suffixes[rng.integers(offsets[:-1], offsets[1:])][run_ids]
        shift = _SHIFT[tied_suffixes % PERIOD, pivot % PERIOD]
        sort_key = 3 * run_ids + np.sign(
            ranks[tied_suffixes + shift] - ranks[pivot + shift]
        )
        order = np.argsort(sort_key)
        block[indices] = tied_suffixes[order]
        indices, offsets = _find_unresolved_ties(indices, run_offsets(sort_key[order]))
