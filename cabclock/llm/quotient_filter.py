"""A counting quotient filter, built in bulk from sorted fingerprints.

Based on Pandey, Bender, Johnson and Patro, "A general-purpose counting filter" (2017). The high
bits of a fingerprint (its quotient) select a home slot; only the remainder is stored. Remainders
with the same quotient form a sorted run that starts at the home slot or right after the previous
run. The n-th set bits of ``occupied`` and ``run_ends`` belong to the same run.
"""

from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np

from cabclock.llm.arrays import run_offsets

FILTER_SCHEMA = "remainder_bits int, occupied binary, run_ends binary, remainders binary, counters binary"

_MAX_LOAD_FACTOR = 0.95


class QuotientFilter(NamedTuple):
    """A serialised filter whose fields match ``FILTER_SCHEMA``. A zero counter marks an empty slot.

    Remainders and counters are each packed at the minimum byte width that fits their largest value.
    """

    remainder_bits: int
    occupied: bytes
    run_ends: bytes
    remainders: bytes
    counters: bytes

    @classmethod
    def build(
        cls, fingerprints: np.ndarray, counts: np.ndarray, fingerprint_bits: int
    ) -> Self:
        """Build the smallest filter for non-empty ``fingerprints``, summing counts of duplicates."""
        order = np.argsort(fingerprints, kind="stable")
        starts = run_offsets(fingerprints[order])[:-1]
        fingerprints = fingerprints[order][starts]
        counts = np.add.reduceat(counts[order], starts)

        quotient_bits = min(
            int(len(starts) / _MAX_LOAD_FACTOR).bit_length(), fingerprint_bits
        )
        remainder_bits = fingerprint_bits - quotient_bits
        quotients = fingerprints >> remainder_bits
        rank = np.arange(len(starts))
        slots = rank + np.maximum.accumulate(quotients - rank)
        n_slots = (max((1 << quotient_bits) - 1, slots[-1]) | 7) + 1

        occupied, run_ends = np.zeros((2, n_slots), bool)
        occupied[quotients] = True
        run_ends[slots[run_offsets(quotients)[1:] - 1]] = True
        remainders, counters = np.zeros((2, n_slots), np.int64)
        remainders[slots] = fingerprints & ((1 << remainder_bits) - 1)
        counters[slots] = counts
        fields = (
            *map(np.packbits, (occupied, run_ends)),
            *map(_pack_ints, (remainders, counters)),
        )
        return cls(remainder_bits, *(field.tobytes() for field in fields))

    @classmethod
    def merge(cls, filters: Iterable[Self], fingerprint_bits: int) -> Self:
        """Merge filters losslessly, summing their counts. The filters may differ in size.

        Each filter returns its fingerprints in order, so the stable sort only has to merge runs.
        """
        fingerprints, counts = zip(*(qf.items() for qf in filters))
        return cls.build(
            np.concatenate(fingerprints), np.concatenate(counts), fingerprint_bits
        )

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order, and their counts."""
        n_slots = 8 * len(self.occupied)
        counters = _unpack_ints(self.counters, n_slots)
        slots = np.flatnonzero(counters)
        quotients = _set_bit_indices(self.occupied)[
            np.searchsorted(_set_bit_indices(self.run_ends), slots)
        ]
        remainders = _unpack_ints(self.remainders, n_slots)[slots]
        return quotients << self.remainder_bits | remainders, counters[slots]


def _pack_ints(values: np.ndarray) -> np.ndarray:
    width = (int(values.max()).bit_length() + 7) // 8
    return values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width]


def _unpack_ints(packed: bytes, size: int) -> np.ndarray:
    values = np.zeros((size, 8), np.uint8)
    width = len(packed) // size
    values[:, :width] = np.frombuffer(packed, np.uint8).reshape(size, width)
    return values.view("<i8").ravel()


def _set_bit_indices(bitmap: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
