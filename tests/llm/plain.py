"""Brute-force reference implementations of the operators."""

import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations, compress, groupby

import tokenizers

from tests.llm.corpora import split_words


def keep_masks(
    sequences: dict[int, Sequence], window_size: int
) -> dict[int, list[bool]]:
    seen, masks = set(), {}
    for doc_id, sequence in sorted(sequences.items()):
        masks[doc_id] = [True] * len(sequence)
        for start in range(len(sequence) - window_size + 1):
            window = sequence[start : start + window_size]
            if window in seen:
                masks[doc_id][start : start + window_size] = [False] * window_size
            seen.add(window)
    return masks


def counts_and_spans(mask: list[bool]) -> tuple:
    runs = [
        list(run)
        for is_kept, run in groupby(range(len(mask)), mask.__getitem__)
        if not is_kept
    ]
    return len(mask), mask.count(False), [(run[0], run[-1] + 1) for run in runs]


def reference_word_dedup(texts: dict, window_size: int) -> dict:
    words = {doc_id: tuple(split_words(text)) for doc_id, text in texts.items()}
    return {
        doc_id: (
            *counts_and_spans(mask),
            b" ".join(compress(words[doc_id], mask)).decode(),
        )
        for doc_id, mask in keep_masks(words, window_size).items()
    }


def reference_byte_dedup(texts: dict, window_size: int) -> dict:
    data = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    return {
        doc_id: (*counts_and_spans(mask), bytes(compress(data[doc_id], mask)))
        for doc_id, mask in keep_masks(data, window_size).items()
    }


def reference_jaccard_dedup(
    texts: dict, shingle_size: int = 5, threshold: float = 0.75
) -> dict:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text, lower=True)
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles[doc_id] = {
            b" ".join(words[start : start + shingle_size]) for start in starts
        }
    clusters = {doc_id: {doc_id} for doc_id in texts}
    degrees = dict.fromkeys(texts, 0)
    min_similarity = Fraction(str(threshold))
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= min_similarity * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            if clusters[a] is not clusters[b]:
                merged = clusters[a] | clusters[b]
                clusters.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (
            len(shingles[doc_id]),
            min(cluster),
            len(cluster),
            doc_id == min(cluster),
            degrees[doc_id],
        )
        for doc_id, cluster in clusters.items()
    }


class ReferencePpm:
    """Textbook PPMC or PPMD model with exclusion, processing one byte at a time."""

    def __init__(self, order: int, training_texts, escape: str):
        self.order = order
        self.counts = defaultdict(Counter)
        self.discount, self.novelty = {"C": (0, 1), "D": (0.5, 0.5)}[escape]
        for text in training_texts:
            for context, symbol in self.events(text):
                for start in range(order + 1):
                    self.counts[context[start:]][symbol] += 1
                    if self.counts[context[start:]][symbol] > 1:
                        break

    def events(self, text: str | None):
        data = b"\xff" * self.order + b" ".join(split_words(text, lower=True)) + b"\xff"
        return [
            (data[pos - self.order : pos], data[pos])
            for pos in range(self.order, len(data))
        ]

    def probability(self, context: bytes, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            if context_counts := self.counts.get(context[start:]):
                counts = {
                    byte: context_counts[byte] - self.discount
                    for byte in context_counts.keys() - excluded
                }
                escape_count = self.novelty * len(context_counts)
                total = escape_count + sum(counts.values())
                if symbol in context_counts:
                    return escape_prob * counts[symbol] / total
                escape_prob, excluded = (
                    escape_prob * escape_count / total,
                    excluded | set(context_counts),
                )
        return escape_prob / (256 - len(excluded))

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(*event)) for event in self.events(text))


def reference_ppm_scores(
    rows: list[tuple], is_training, order: int, escape: str = "D"
) -> list[tuple]:
    training_texts = [text for doc_id, text in rows if is_training(doc_id)]
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_words(text, lower=True), None]
    )
    smoothed_total = counts.total() + len(counts) + 1
    model = ReferencePpm(order, training_texts, escape)
    scores = []
    for doc_id, text in rows:
        frequencies = [
            counts[token] for token in [*split_words(text, lower=True), None]
        ]
        unigram_score = sum(
            math.log10((count + 1) / smoothed_total) for count in frequencies
        )
        token_stats = (
            len(frequencies),
            sum(count > 0 for count in frequencies),
            counts.total(),
        )
        scores.append(
            (
                doc_id,
                not is_training(doc_id),
                *token_stats,
                unigram_score,
                model.score(text),
            )
        )
    return scores


def reference_tokenize(hf_tokenizer: tokenizers.Tokenizer, text: str | None) -> tuple:
    ids = hf_tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, len(ids), hf_tokenizer.decode(ids, skip_special_tokens=False)
