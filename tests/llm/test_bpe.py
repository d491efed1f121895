import json
import os
import random
from itertools import pairwise
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from cabclock.llm.arrays import sizes_to_offsets
from cabclock.llm.bpe import decode_documents, encode_documents
from cabclock.llm.merges import Merges
from cabclock.llm.tokenizer import Tokenizer
from tests.helpers import assert_rows_equal, get_query_plan
from tests.llm.corpora import collect_by_id, create_documents_df
from tests.llm.plain import reference_tokenize

EDGE_CASE_TEXTS = [
    "It's we'LL 'tis x'd'm 1234 ½ ΟΔΟΣ İstanbul ǅ é ́",
    "<|endoftext|>a<|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext| é<|endoftext|>é",
    "a\x1cb\x1f \x85c d e​f\x00 ­",
    "!" * 700 + "a" * 701 + "ab" * 90,
    "".join(map(chr, range(0x21, 0x300))),
    " ".join(f"a{chr(code)}b {chr(code)}" for code in range(0x21, 0x300)),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request) -> tuple[Tokenizer, tokenizers.Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return Tokenizer.from_file(path), tokenizers.Tokenizer.from_file(path)


def assert_batch_matches_reference(tokenizer_pair, texts: list[str]) -> None:
    tokenizer, hf_tokenizer = tokenizer_pair
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    actual = zip(
        ids.to_pylist(),
        ids.value_lengths().to_pylist(),
        tokenizer.decode(ids).to_pylist(),
    )
    assert list(actual) == [reference_tokenize(hf_tokenizer, text) for text in texts]


def test_document_tokenization_matches_reference(docs, texts, both):
    tokenizer, hf_tokenizer = both
    expected = {
        doc_id: reference_tokenize(hf_tokenizer, text) for doc_id, text in texts.items()
    }
    clashing_docs = docs.withColumn("token_ids", docs["source"])
    single_pass = encode_documents(clashing_docs, tokenizer, round_trip=True)
    two_pass = decode_documents(encode_documents(docs, tokenizer), tokenizer)
    for result in (single_pass, two_pass):
        assert collect_by_id(result, "token_ids", "n_tokens", "decoded") == expected
        assert result.columns[: len(docs.columns)] == docs.columns
    assert get_query_plan(single_pass, "simple").count("there_and_back") == 1


def test_edge_case_texts_match_reference(both):
    assert_batch_matches_reference(both, EDGE_CASE_TEXTS)


@settings(deadline=None, database=None, max_examples=60)
@given(texts=st.lists(st.text() | st.text("abeinst' .É"), min_size=1, max_size=8))
def test_arbitrary_texts_match_reference(both, texts):
    assert_batch_matches_reference(both, texts)


def test_decode_skips_unknown_and_null_token_ids(spark, both):
    tokenizer, hf_tokenizer = both
    df = spark.createDataFrame(
        [([320, None, -4, 10**6, 321],), (None,)], "token_ids array<int>"
    )
    decoded = decode_documents(df, tokenizer).select("decoded")
    assert_rows_equal(decoded, [(hf_tokenizer.decode([320, 321]),), ("",)])


def test_encode_handles_duplicates_null_ids_and_empty_input(spark, no_docs, both):
    tokenizer, hf_tokenizer = both
    rows = [(1, "to be"), (1, "to be"), (None, "or not")]
    result = encode_documents(create_documents_df(spark, rows), tokenizer).select(
        "doc_id", "token_ids"
    )
    assert_rows_equal(
        result,
        [(doc_id, reference_tokenize(hf_tokenizer, text)[0]) for doc_id, text in rows],
    )
    assert encode_documents(no_docs, tokenizer).collect() == []


@pytest.mark.parametrize("seed", range(5))
def test_exact_merge_runs_only_for_mispredicted_words(seed, monkeypatch):
    rng, pairs = random.Random(seed), []
    while len(pairs) < 25:
        pair = tuple(rng.choices(range(3 + len(pairs) // 2), k=2))
        pairs += [pair] * (pair not in pairs)
    merges = Merges(*np.array(pairs).T, np.arange(3, 28), 28)
    words = [rng.choices(range(3), k=rng.choice([1, 2, 5, 9, 80])) for _ in range(500)]
    symbols = np.concatenate(words)
    offsets = sizes_to_offsets(list(map(len, words)))

    def reference_merge(word: list[int]) -> list[int]:
        while candidates := [
            (pairs.index(p), pos) for pos, p in enumerate(pairwise(word)) if p in pairs
        ]:
            rank, pos = min(candidates)
            word = [*word[:pos], 3 + rank, *word[pos + 2 :]]
        return word

    monkeypatch.setattr(merges, "merge_exactly", Mock(wraps=merges.merge_exactly))
    tokens, token_offsets = merges.encode(symbols, offsets)
    expected = list(map(reference_merge, words))
    assert [part.tolist() for part in np.split(tokens, token_offsets[1:-1])] == expected
    predictions = np.split(merges.speculate(symbols, offsets), offsets[1:-1])
    num_mispredicted = sum(
        pred[pred >= 0].tolist() != target
        for pred, target in zip(predictions, expected)
    )
    _, merged_offsets = merges.merge_exactly.call_args.args
    assert len(merged_offsets) - 1 == num_mispredicted


def test_rejects_unsupported_tokenizer_config():
    spec = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    )
    spec["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer(spec)
