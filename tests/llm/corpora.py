"""Small synthetic corpora with duplicates, shared passages and edge cases."""

import random
import re
from collections.abc import Iterable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for output and intermediate columns.
CLASHING_COLUMNS = (
    "place",
    "tie",
    "row",
    "size",
    "kept",
    "score",
    "count",
    "start",
    "copies",
    "a.b",
)


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def normalise_whitespace(text: str | None) -> str:
    return re.sub(r"[ \t-\r]+", " ", text or "")


def sha256_hex(data: bytes) -> str:
    return sha256(data).hexdigest()


def random_text(rng: random.Random, num_words: int) -> str:
    syllables = ["ka", "lo", "mi", "Ré", "su", "ta", "nö", "vi", "Zu", "an", "or", "el"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [random_text(rng, 1)]
    return " ".join(words)


def edge_case_texts() -> list[str | None]:
    rng = random.Random(7)
    passage = random_text(rng, 60)
    base = random_text(rng, 120)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "a b c d",
        "a  b\nc d",
        " a b c d",
        "\x00" * 150,
    ]
    texts += [
        "a" * 130,
        "ab" * 1500,
        "echo " * 45,
        "no break 語 😀 İΣ " * 9,
        "\x1c\x85",
    ]
    texts += [
        base,
        base,
        base.replace(" ", "\r\n"),
        base.upper(),
        base[:400],
        base[300:],
    ]
    texts += [
        apply_random_edits(rng, base, num_edits)
        for num_edits in (1, 2, 3, 4, 5, 6, 8, 12)
    ]
    texts += [
        f"{random_text(rng, n)} {passage} {random_text(rng, 30 - n)}"
        for n in range(0, 30, 4)
    ]
    texts += [
        f"{passage} {random_text(rng, 5)} {passage}",
        random_text(rng, 15_000) + " " + passage,
    ]
    texts += [random_text(rng, rng.randint(1, 90)) for _ in range(25)]
    rng.shuffle(texts)
    return texts


def assign_doc_ids(texts: Iterable[str | None]) -> dict[int, str | None]:
    """Assign ascending, non-contiguous document IDs, starting from a negative value."""
    return {7 * index - 50: text for index, text in enumerate(texts)}


def create_documents_df(spark: SparkSession, rows: dict | Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)``."""
    rows = [
        (*row, "web")[:3] for row in (rows.items() if isinstance(rows, dict) else rows)
    ]
    schema = pa.schema(
        [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit("mine").alias(name) for name in CLASHING_COLUMNS))


def collect_by_id(result: DataFrame, *columns: str) -> dict[int, tuple]:
    rows = result.select("doc_id", *columns).collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row[0]: tuple(row[1:]) for row in rows}
