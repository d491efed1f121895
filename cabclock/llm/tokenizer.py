"""A byte-level BPE tokenizer for batches of Arrow strings, read from a ``tokenizers`` JSON file."""

import json
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers

from cabclock.llm.arrays import sizes_to_offsets, from_lists, from_strings, to_lists
from cabclock.llm.merges import Merges
from cabclock.llm.words import Words

# Byte-level vocabularies map these bytes to their own code points, and the rest to U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHER_BYTES = sorted(set(range(256)) - set(_VISIBLE_BYTES))
_CODEPOINT_TO_BYTE = {byte: byte for byte in _VISIBLE_BYTES} | dict(
    enumerate(_OTHER_BYTES, 0x100)
)

# A tokenizer with this pipeline processes each whitespace-delimited segment independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_LEVEL_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Outside the visible Latin characters, Python's Unicode tables may differ from the library's.
_NON_LATIN_PATTERN = "[^!-~¡-ɏ]"

# This byte never occurs in valid UTF-8, so it can mark a word as an added token.
_ADDED_TOKEN_MARKER = b"\xff"


class Tokenizer:
    """Produces the same ids as ``tokenizers``, without special tokens, truncation or padding."""

    def __init__(self, spec: dict):
        _check_supported(spec)
        model = spec["model"]
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        alphabet = [
            chr(code) for code in sorted(_CODEPOINT_TO_BYTE, key=_CODEPOINT_TO_BYTE.get)
        ]
        self._symbols = np.array([vocab[char] for char in alphabet])
        self._last_symbols = np.array([vocab[char + suffix] for char in alphabet])

        id_to_token = {
            token_id: token for token, token_id in (vocab | added_tokens).items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64
        )
        self.merges = Merges(*merges.reshape(-1, 3).T.copy(), max(id_to_token) + 1)

        self._added_words = pa.array(
            [_ADDED_TOKEN_MARKER + token.encode() for token in added_tokens],
            pa.binary(),
        )
        self._added_ids = pa.array(
            [[token_id] for token_id in added_tokens.values()], pa.list_(pa.int32())
        )
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added_pattern = "|".join(map(regex.escape, longest_first)) or r"[^\s\S]"

        pipeline = {name: spec[name] for name in ("normalizer", "pre_tokenizer")}
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self._library = tokenizers.Tokenizer.from_str(
            json.dumps(pipeline | {"model": empty_model})
        )
        self._is_wordwise = pipeline == {
            "normalizer": {"type": "Sequence", "normalizers": _WORD_LEVEL_NORMALIZERS},
            "pre_tokenizer": {
                "type": "Sequence",
                "pretokenizers": _WORD_LEVEL_PRETOKENIZERS,
            },
        }

        self._decodes_bytes = spec["decoder"] is not None
        token_to_bytes = _to_bytes if self._decodes_bytes else str.encode
        id_to_bytes = {
            token_id: token_to_bytes(token)
            for token, token_id in vocab.items()
            if token not in added_tokens
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in added_tokens.items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_token) + 1)), pa.binary()
        )

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a tokenizer from a JSON file.

        Executors don't need the file because the lookup tables are serialised with the tasks.
        """
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids, processing each distinct segment and word once per batch."""
        if self._is_wordwise:
            segments = Words.of(texts)
            segments, offsets = segments.strings().dictionary_encode(), segments.bounds
        else:
            segments = texts.fill_null("").dictionary_encode()
            offsets = np.arange(len(texts) + 1)
        words = self._split(segments.dictionary)
        segment_token_ids = _concat_lists(
            self._word_ids(words.flatten()), words.offsets.to_numpy()
        )
        return _concat_lists(segment_token_ids.take(segments.indices), offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, keeping special tokens and skipping unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self._spellings))
        tokens = self._spellings.take(pa.array(flat_ids, mask=is_unknown))
        if tokens.null_count:
            offsets = sizes_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        tokens_by_text = to_lists(offsets, tokens.drop_null())
        if not self._decodes_bytes:
            return pc.binary_join(tokens_by_text, b" ").view(pa.string())
        texts = pc.binary_join(tokens_by_text, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        words = words.dictionary_encode()
        data, offsets = from_strings(words.dictionary)
        symbols = self._symbols[data]
        symbols[offsets[1:] - 1] = self._last_symbols[data[offsets[1:] - 1]]
        tokens, offsets = self.merges.encode(symbols, offsets)
        ids = pa.concat_arrays(
            [self._added_ids, to_lists(offsets, tokens.astype(np.int32))]
        )
        merged_idx = pa.array(np.arange(len(self._added_ids), len(ids), dtype=np.int32))
        row_idx = pc.coalesce(
            pc.index_in(words.dictionary, self._added_words), merged_idx
        )
        return ids.take(row_idx.take(words.indices))

    def _split(self, segments: pa.Array) -> pa.ListArray:
        """Normalise and pre-tokenize each segment, returning its words as bytes."""
        needs_fallback = pc.match_substring_regex(
            segments, f"{_NON_LATIN_PATTERN}|{self._added_pattern}"
        )
        needs_fallback = needs_fallback.to_numpy(zero_copy_only=False) | (
            not self._is_wordwise
        )
        fallback_words = map(
            self._split_by_library, segments.filter(needs_fallback).to_pylist()
        )
        parts = [
            _split_latin(segments.filter(~needs_fallback)),
            pa.array(fallback_words, pa.list_(pa.binary())),
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(needs_fallback, kind="stable"))
        )

    def _split_by_library(self, segment: str) -> list[bytes]:
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        words = []
        for idx, part in enumerate(regex.split(f"({self._added_pattern})", segment)):
            if idx % 2:
                words.append(_ADDED_TOKEN_MARKER + part.encode())
            elif part:
                normalised = normalizer.normalize_str(part) if normalizer else part
                pieces = pre_tokenizer.pre_tokenize_str(normalised)
                words.extend(_to_bytes(piece) for piece, _ in pieces if piece)
        return words


def _split_latin(segments: pa.Array) -> pa.ListArray:
    """Split all segments into lowercase words in one regex pass, using newlines as terminators."""
    lines = "\n".join([*segments.to_numpy(zero_copy_only=False), ""]).lower()
    matches = pa.array(regex.findall(rf"{_WORD_PATTERN}|\n", lines), pa.string())
    is_word = pc.not_equal(matches, "\n").to_numpy(zero_copy_only=False)
    ends = np.flatnonzero(~is_word)
    offsets = np.append(0, ends - np.arange(len(ends)))
    return to_lists(offsets, matches.filter(is_word).view(pa.binary()))


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate each group of consecutive lists delimited by ``offsets``."""
    values, inner_offsets = from_lists(lists)
    return to_lists(inner_offsets[offsets], values)


def _to_bytes(spelling: str) -> bytes:
    return spelling.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported_flags = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if spec["normalizer"] else []),
    )
    if (
        model.get("type") != "BPE"
        or any(map(model.get, unsupported_options))
        or pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
        != "ByteLevel"
        or (spec["decoder"] and spec["decoder"]["type"] != "ByteLevel")
        or any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
