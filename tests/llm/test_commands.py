import os
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from cabclock.llm.__main__ import main

# Synthetic test data. The pseudonymisation key below is also fake.
TEXTS = {
    1: "a b c d e f g",
    2: "a  b c d e f g",
    3: "a b c d e f g h",
    4: "ask jo@example.com",
}


@pytest.fixture
def stored(tmp_path) -> str:
    rows = [
        {"doc_id": n, "text": text, "source": f"s{n % 2}"} for n, text in TEXTS.items()
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    return str(tmp_path / "documents.parquet")


@pytest.fixture
def run(spark, tmp_path):
    output_paths = (str(tmp_path / f"output{index}") for index in count())

    def run_command(*args) -> str:
        main([*map(str, args), output_path := next(output_paths)])
        return output_path

    return run_command


def column(path: str, name: str) -> dict:
    return {row["doc_id"]: row[name] for row in pq.read_table(path).to_pylist()}


def test_commands_can_be_chained(run, stored, tmp_path):
    exact_dedup_path = run("drop-exact-copies", stored)
    assert set(column(exact_dedup_path, "text")) == {1, 3, 4}
    near_dedup_path = run("drop-near-copies", exact_dedup_path)
    assert set(column(near_dedup_path, "text")) == {1, 4}
    pq.write_table(
        pa.table({"source": ["s0"], "weight": [1.0]}), tmp_path / "weights.parquet"
    )
    mixed_path = run(
        "mix-sources", "--most-copies", 3, near_dedup_path, tmp_path / "weights.parquet"
    )
    assert pq.read_table(mixed_path)["doc_id"].to_pylist() == [4, 4, 4]


def test_span_dedup_respects_window_and_length_options(run, stored):
    kept_texts = column(run("cut-repeated-words", "--window", 3, stored), "kept_text")
    assert kept_texts == TEXTS | {2: "", 3: "h"}
    assert (
        column(run("cut-repeated-bytes", "--length", 13, stored), "kept_bytes")[3]
        == b" h"
    )


def test_encoding_and_pseudonymisation_round_trip(run, stored, tmp_path):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert (
        column(
            run("decode", run("encode", stored, tokenizer_path), tokenizer_path), "text"
        )
        == TEXTS
    )
    (key_path := tmp_path / "key").write_text("not a real key\n")
    pseudonymised_path = run("pseudonymise", stored, key_path)
    assert "example" not in column(pseudonymised_path, "text")[4]
    assert (
        column(run("pseudonymise", "--inverse", pseudonymised_path, key_path), "text")
        == TEXTS
    )


def test_learn_from_predicate_selects_training_rows(run, stored):
    scores_path = run(
        "score-language", "--learn-from", "source = 's1'", "--order", 2, stored
    )
    assert column(scores_path, "held_out") == {1: False, 2: True, 3: False, 4: True}


def test_drop_toxic_keeps_non_toxic_documents(run, stored):
    assert (
        column(run("drop-toxic", stored, run("fit-toxicity", stored)), "text") == TEXTS
    )


def test_existing_output_is_not_overwritten(run, stored):
    output_path = run("fingerprint", stored)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["fingerprint", stored, output_path])
    assert len(set(column(output_path, "fingerprint").values())) == len(TEXTS)
