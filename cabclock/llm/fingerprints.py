"""Closed-syncmer document fingerprinting and comparison. No operation requires a shuffle.

Each row is processed independently and in full, regardless of its id or length. Null text is
treated as empty, identical texts have identical fingerprints and a ``likeness`` of 1, and empty
input yields empty output. Output columns overwrite existing columns of the same name, and all
other columns pass through.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from cabclock.llm.arrays import row_indices
from cabclock.llm.corpus import text_or_empty
from cabclock.llm.syncmers import Syncmers
from cabclock.llm.tasks import Columns, chunked_udf, map_chunks

_MATCH_FIELDS = ["likeness", "passages"]
_MATCH_SCHEMA = "likeness: double, passages: array<struct<start: int, other_start: int, length: int>>"


def fingerprint_documents(
    docs: DataFrame, syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Add the binary ``fingerprint`` of ``text``: five bytes of hash and position per anchor."""
    fingerprint_udf = chunked_udf(syncmers.fingerprints, "binary")
    return docs.withColumn("fingerprint", fingerprint_udf(text_or_empty()))


def match_fingerprints(
    left: Column | str, right: Column | str, syncmers: Syncmers = Syncmers()
) -> Column:
    """Compare two stored fingerprints and return a struct of ``likeness`` and ``passages``.

    ``likeness`` is a similarity score from 0 to 1. Each shared passage spans at least two anchors
    and reports its start offset in both texts and its ``length``, in bytes. A null fingerprint
    matches nothing.
    """

    def match_batch(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            syncmers.match(left_batch, right_batch), _MATCH_FIELDS
        )

    return chunked_udf(match_batch, f"struct<{_MATCH_SCHEMA}>")(left, right)


def compare_documents(
    docs: DataFrame, others: Mapping[str, Column | str], syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Fingerprint ``text`` and compare it with other text columns of the same row in one pass.

    Adds ``fingerprint`` and one struct column per name in ``others``, containing that text's
    ``fingerprint`` and the fields returned by ``match_fingerprints``.
    """
    output_cols = ["fingerprint", *others]

    def compare_batch(texts: pa.Array, *other_texts: pa.Array) -> pa.Array:
        results = [syncmers.fingerprints(texts)]
        for other_fingerprints in map(syncmers.fingerprints, other_texts):
            fields = [
                other_fingerprints,
                *syncmers.match(results[0], other_fingerprints),
            ]
            results.append(
                pa.StructArray.from_arrays(fields, ["fingerprint", *_MATCH_FIELDS])
            )
        return pa.StructArray.from_arrays(results, output_cols)

    fields_ddl = "".join(
        f", `{name}`: struct<fingerprint: binary, {_MATCH_SCHEMA}>" for name in others
    )
    compare_udf = chunked_udf(compare_batch, f"struct<fingerprint: binary{fields_ddl}>")
    compared = docs.withColumn(
        "fingerprint", compare_udf(*map(text_or_empty, ["text", *others.values()]))
    )
    return compared.withColumns(
        {name: compared["fingerprint"][name] for name in output_cols}
    )


def list_anchors(docs: DataFrame, syncmers: Syncmers = Syncmers()) -> DataFrame:
    """Return ``doc_id``, byte ``position`` and 64-bit ``anchor`` for corpus-wide passage lookup."""

    def extract_anchors(chunk: pa.RecordBatch) -> Columns:
        hashes, positions, offsets = syncmers.anchors(chunk["text"])
        return [
            chunk["doc_id"].take(row_indices(offsets)),
            positions,
            hashes.view(np.int64),
        ]

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return map_chunks(
        texts, extract_anchors, "doc_id bigint, position int, anchor bigint"
    )
