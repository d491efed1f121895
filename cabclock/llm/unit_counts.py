"""Count corpus units, such as words or byte n-grams, and sum their weights per text.

The unit table grows with the corpus, so only a bounded number of the most frequent units is
broadcast. These cover nearly all occurrences and every hot key; rare units use a regular join.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length

from cabclock.llm.arrays import row_indices, to_lists
from cabclock.llm.corpus import KEY, KEY_SCHEMA
from cabclock.llm.tables import checkpoint
from cabclock.llm.tasks import Columns, map_chunks

# Maps a batch of texts to their units (as 64-bit integers) and per-text offsets.
UnitExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Limits memory use: every byte may yield a unit, which needs several 64-bit intermediate values.
_CHUNK_BYTES = 1_500_000


def count_units(texts: DataFrame, extract_units: UnitExtractor) -> DataFrame:
    """Count each ``unit`` across all texts (``seen``) and across training texts (``learned``).

    ``texts`` must have the columns ``text`` and ``is_training``.
    """

    def count_chunk(chunk: pa.RecordBatch) -> Columns:
        parts = []
        for is_training in (True, False):
            split_texts = chunk["text"].filter(
                pc.equal(chunk["is_training"], is_training)
            )
            units, counts = np.unique(extract_units(split_texts)[0], return_counts=True)
            parts.append((units, counts, counts * is_training))
        return [np.concatenate(column) for column in zip(*parts)]

    schema = "unit bigint, seen bigint, learned bigint"
    counts = map_chunks(
        texts.select("text", "is_training"), count_chunk, schema, _CHUNK_BYTES
    )
    totals = (F.sum(name).alias(name) for name in ("seen", "learned"))
    return checkpoint(counts.groupBy("unit").agg(*totals))


def sum_weights(
    texts: DataFrame,
    extract_units: UnitExtractor,
    unit_table: DataFrame,
    weight_cols: Sequence[str],
    max_broadcast_units: int,
) -> DataFrame:
    """Sum each of ``weight_cols`` over a document's units, grouped by document key.

    ``unit_table`` must be materialized and contain every ``unit`` in the texts with its frequency
    (``seen``).
    """
    is_common = col("seen") >= _frequency_threshold(unit_table, max_broadcast_units)
    common_units = unit_table.where(is_common).select("unit", *weight_cols).toArrow()
    unit_ids, *weights = (column.to_numpy() for column in common_units.columns)
    # Lookup misses return index -1, which selects this trailing zero.
    weights = [np.append(column, 0.0) for column in weights]
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(
        (pd.Index(unit_ids), weights)
    )

    def sum_common(chunk: pa.RecordBatch) -> Columns:
        common_index, common_weights = broadcast_lookup.value
        units, offsets = extract_units(chunk["text"])
        lookup_idx = common_index.get_indexer(units)
        text_idx = row_indices(offsets)
        rare_idx = np.flatnonzero(lookup_idx < 0)
        sums = (
            np.bincount(text_idx, column[lookup_idx], len(chunk))
            for column in common_weights
        )
        rare_units = to_lists(np.searchsorted(rare_idx, offsets), units[rare_idx])
        return [*chunk.select(KEY).columns, rare_units, *sums]

    schema = ", ".join(
        [KEY_SCHEMA, "rare array<bigint>", *(f"{name} double" for name in weight_cols)]
    )
    partial_sums = checkpoint(
        map_chunks(texts.select(*KEY, "text"), sum_common, schema, _CHUNK_BYTES)
    )
    rare_df = partial_sums.select(*KEY, explode("rare").alias("unit"))
    rare_weights = rare_df.join(unit_table.where(~is_common), "unit").select(
        *KEY, *weight_cols
    )
    contributions = partial_sums.drop("rare").unionByName(rare_weights)
    return contributions.groupBy(KEY).agg(
        *(F.sum(name).alias(name) for name in weight_cols)
    )


def _frequency_threshold(unit_table: DataFrame, limit: int) -> int:
    """Return the smallest power-of-two frequency reached by at most ``limit`` units."""
    bit_length = length(F.bin("seen")).alias("digits")
    histogram = sorted(unit_table.groupBy(bit_length).count().collect(), reverse=True)
    cumulative = accumulate(count for _, count in histogram)
    return next(
        (2**row.digits for row, count in zip(histogram, cumulative) if count > limit), 1
    )
