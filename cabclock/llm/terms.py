"""Extract terms (lowercased words and their stems) from a batch of texts.

A stem is the first few letters of a longer word followed by a ``*`` wildcard. It covers inflections
and compounds, which matters most for languages with no available word list.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cabclock.llm.arrays import rolling_hashes, row_indices, run_offsets, window_starts
from cabclock.llm.words import Words

STEM_LETTERS = (4, 5, 6, 7)

_LENGTH_CLASSES_PER_DOUBLING = 8

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_WIDE_PUNCTUATION = "¡«»¿–—‘’‚“”„… "


class Terms:
    def __init__(self, texts: pa.Array):
        self.lowered = pc.utf8_lower(texts)
        words = Words.of(self.lowered, _SEPARATORS)
        encoded = words.strings().dictionary_encode()
        full_words = pc.utf8_trim(encoded.dictionary, _WIDE_PUNCTUATION)
        self._words = words
        self._text_no = row_indices(words.bounds)
        self._word_no = encoded.indices.to_numpy()
        self._forms = [
            full_words,
            *(_extract_stems(full_words, length) for length in STEM_LETTERS),
        ]

    def matches(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first matching ``vocabulary`` index for each matched word."""
        vocab_indices = (pc.index_in(form, vocabulary) for form in self._forms)
        term_idx = (
            pc.min_element_wise(*vocab_indices).fill_null(-1).to_numpy()[self._word_no]
        )
        matched_idx = np.flatnonzero(term_idx >= 0)
        return self._text_no[matched_idx], term_idx[matched_idx].astype(np.int64)

    def count_hits(self, lexicons: Sequence[Sequence[str]]) -> list[np.ndarray]:
        """Count the words in each text that match each lexicon. Supports at most 63 lexicons."""
        mask_by_term: dict[str, int] = {}
        for bit, lexicon in enumerate(lexicons):
            for term in lexicon:
                mask_by_term[term] = mask_by_term.get(term, 0) | 1 << bit
        terms = pa.array(mask_by_term, pa.string())
        masks = np.array([*mask_by_term.values(), 0])
        term_indices = (
            pc.index_in(form, terms).fill_null(-1).to_numpy() for form in self._forms
        )
        word_masks = np.bitwise_or.reduce([masks[idx] for idx in term_indices])[
            self._word_no
        ]
        text_idx, word_masks = self._text_no[word_masks > 0], word_masks[word_masks > 0]
        return [
            np.bincount(
                text_idx[word_masks & 1 << bit > 0], minlength=len(self.lowered)
            )
            for bit in range(len(lexicons))
        ]

    def signatures(self) -> np.ndarray:
        """Return each text's MinHash over word trigrams, which near-duplicates usually share."""
        text_idx, start = window_starts(self._words.bounds, 3)
        min_hashes = np.full(len(self.lowered), np.iinfo(np.int64).max)
        np.minimum.at(
            min_hashes,
            text_idx,
            rolling_hashes(self._words.hashes(), 3)[start].view(np.int64),
        )
        return min_hashes

    def copy_groups(self) -> np.ndarray:
        """Return a group key per text, shared by exact duplicates and most near-duplicates.

        The key includes a length bucket because duplicates have similar lengths, unlike texts that
        only share a phrase. Texts too short for a signature are keyed by their word hashes.
        """
        group_keys = self.signatures()
        lengths = np.diff(self._words.bounds)
        if (is_short := (lengths < 3)[self._text_no]).any():
            hashes = self._words.hashes()[is_short].view(np.int64)
            np.add.at(group_keys, self._text_no[is_short], hashes)
        return group_keys ^ (
            np.log2(lengths + 1) * _LENGTH_CLASSES_PER_DOUBLING
        ).astype(np.int64)

    def uses(self) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return the text index, word and term for each term of each distinct word in a text."""
        text_idx, word_idx = distinct_pairs(self._text_no, self._word_no)
        terms = pa.concat_arrays([form.take(word_idx) for form in self._forms])
        pair_idx = np.flatnonzero(terms.is_valid()) % max(len(word_idx), 1)
        return (
            text_idx[pair_idx],
            self._forms[0].take(word_idx[pair_idx]),
            terms.drop_null(),
        )

    def totals(self, *weights: np.ndarray) -> list[pa.Array | np.ndarray]:
        """Return all terms and their summed text ``weights``, counting each word once per text."""
        text_idx, word_idx = distinct_pairs(self._text_no, self._word_no)
        word_sums = (np.bincount(word_idx, weight[text_idx]) for weight in weights)
        terms = pa.concat_arrays(self._forms).dictionary_encode()
        term_idx = terms.indices.fill_null(-1).to_numpy() + 1
        term_sums = (
            np.bincount(term_idx, np.tile(sums, len(self._forms)))[1:]
            for sums in word_sums
        )
        return [terms.dictionary, *term_sums]


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``(first, second)`` pairs in ascending order."""
    pairs = np.sort(first << 32 | second)
    pairs = pairs[run_offsets(pairs)[:-1]]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _extract_stems(words: pa.Array, stem_length: int) -> pa.Array:
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, stem_length), "*", ""
    )
    return pc.if_else(pc.greater(pc.utf8_length(words), stem_length), stems, None)
