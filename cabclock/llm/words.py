"""Vectorized word tokenization for batches of texts, without creating a Python object per word."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cabclock.llm.arrays import (
    sizes_to_offsets,
    from_strings,
    span_hashes,
    to_binaries,
    to_lists,
)

# Word separators, as raw bytes and as the body of a regex character class.
WHITESPACE = b" \t\n\v\f\r"
WHITESPACE_CLASS = r"\x20\x09-\x0D"

# Typical for prose, including the separator. Only used to estimate the number of shards.
BYTES_PER_WORD = 6


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts.

    Word ``j`` is the ``sizes[j]`` bytes of ``data`` starting at ``starts[j]``. ``bounds`` holds the
    per-text offsets into the words.
    """

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray
    separators: bytes

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> Self:
        data, text_offsets = from_strings(texts)
        is_word_byte = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(data.tobytes().translate(is_word_byte), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        sizes = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
        return cls(
            data, starts, sizes, np.searchsorted(starts, text_offsets), separators
        )

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.sizes)

    def strings(self) -> pa.Array:
        word_bytes = self.data.tobytes().translate(None, self.separators)
        return (
            to_binaries(sizes_to_offsets(self.sizes), word_bytes)
            .cast(pa.binary())
            .view(pa.string())
        )

    def joined(self, mask: np.ndarray | None = None) -> pa.Array:
        """Join each text's words with single spaces, keeping only those in ``mask`` if given."""
        if mask is None:
            return pc.binary_join(to_lists(self.bounds, self.strings()), " ")
        filtered_words = to_lists(
            sizes_to_offsets(mask)[self.bounds], self.strings().filter(mask)
        )
        return pc.binary_join(filtered_words, " ")
