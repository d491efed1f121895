"""Byte-level prediction by partial matching (PPM), with the trie stored as a DataFrame.

Based on Cleary and Witten (1984), with the update exclusion of Moffat (1990). A byte is predicted
from the longest context it followed in training. Each longer context incurs an escape, whose count
is the number of distinct bytes seen there, and those bytes are excluded from the shorter contexts.
A byte seen n times has count n in Moffat's method C and 2n - 1 in Howard's method D (1993), which
assigns a lower escape probability to contexts whose bytes recur.

An n-gram is a context and its next byte, packed into an integer after a leading 1 bit. Dropping its
last byte gives the context, and dropping its first gives the n-gram of the next shorter context.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
)

from cabclock.llm.arrays import from_strings, unaligned_view
from cabclock.llm.tables import checkpoint

MAX_ORDER = 6

# Count increment for each occurrence of a byte after its first, by escape method.
ESCAPE_METHODS = {"C": 1, "D": 2}

# This byte never occurs in UTF-8. It pads the initial context and marks the end of a text.
_BOUNDARY = b"\xff"
_ALPHABET_SIZE = 256


def byte_ngrams(order: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram for every byte and end-of-text marker, plus per-text offsets."""
    padded = pc.binary_join_element_wise(
        _BOUNDARY * order, texts.cast(pa.binary()), _BOUNDARY, b""
    )
    data, offsets = from_strings(padded)
    is_start = np.ones(len(data), bool)
    is_start[np.subtract.outer(offsets[1:], np.arange(1, order + 1))] = False
    ngrams = unaligned_view(data, ">u8")[:-1].astype(np.uint64)[is_start]
    ngrams >>= 8 * (7 - order)
    ngrams |= 1 << 8 * (order + 1)
    return ngrams.view(np.int64), offsets - order * np.arange(len(offsets))


def with_log_probabilities(
    ngrams: DataFrame, order: int, escape_method: str
) -> DataFrame:
    """Return ``unit``, ``seen`` and the last byte's ``log10`` probability for counted n-grams."""
    nodes = _trie(ngrams, order, escape_method)
    contexts = _compute_context_stats(nodes)
    longest_contexts = contexts.filter(col("depth") == order)
    train_ngrams = ngrams.filter("learned > 0").join(
        longest_contexts, _context("unit") == col("context")
    )
    prob = _adjusted_count("learned", escape_method) / col("mass")
    direct_probs = train_ngrams.select("unit", "seen", F.log10(prob).alias("log10"))
    return direct_probs.union(
        _compute_backoff_probabilities(
            ngrams.filter("learned = 0"), nodes, contexts, order
        )
    )


def _adjusted_count(count_col: str, escape_method: str) -> Column:
    return (col(count_col) - 1) * ESCAPE_METHODS[escape_method] + 1


def _context(ngram_col: str) -> Column:
    return shiftright(ngram_col, 8)


def _truncate_context(ngram_col: str, depth: Column) -> Column:
    """Return the n-gram with its context truncated to the last ``depth`` bytes."""
    marker = call_function("shiftleft", lit(1).cast("bigint"), 8 * (depth + 1))
    return col(ngram_col).bitwiseAND(marker - 1).bitwiseOR(marker)


def _explode_depths(ngrams: DataFrame, depths: range) -> DataFrame:
    exploded = ngrams.withColumn("depth", explode(lit(list(depths))))
    return exploded.withColumn("gram", _truncate_context("unit", col("depth")))


def _trie(ngrams: DataFrame, order: int, escape_method: str) -> DataFrame:
    """Build the trie as ``depth``, ``gram`` and ``count`` rows.

    A lower-order n-gram is counted once per distinct extension (update exclusion).
    """
    train_ngrams = ngrams.filter("learned > 0")
    leaves = train_ngrams.select(lit(order).alias("depth"), "unit", "learned")
    extensions = (
        _explode_depths(train_ngrams, range(1, order + 1))
        .select("depth", "gram")
        .distinct()
    )
    depth = col("depth") - 1
    inner_nodes = extensions.groupBy(
        depth.alias("depth"), _truncate_context("gram", depth).alias("gram")
    ).count()
    return checkpoint(
        inner_nodes.union(leaves).withColumn(
            "count", _adjusted_count("count", escape_method)
        )
    )


def _compute_context_stats(nodes: DataFrame) -> DataFrame:
    """Compute ``symbols``, ``mass`` and ``excludes`` for each context.

    ``symbols`` is the number of distinct symbols, ``mass`` the total count including the escape,
    and ``excludes`` the total count of those symbols in the next shorter context. The empty context
    backs off to the uniform alphabet, in which each symbol has a count of one.
    """
    lower_order = nodes.select(
        col("gram").alias("shorter"), col("count").alias("count_below")
    )
    with_suffix = nodes.withColumn(
        "shorter", _truncate_context("gram", col("depth") - 1)
    )
    return checkpoint(
        with_suffix.filter("depth > 0")
        .join(lower_order, "shorter")
        .unionByName(with_suffix.filter("depth = 0").withColumn("count_below", lit(1)))
        .groupBy("depth", _context("gram").alias("context"))
        .agg(
            count("*").alias("symbols"),
            F.sum(col("count") + 1).alias("mass"),
            F.sum("count_below").alias("excludes"),
        )
    )


def _compute_backoff_probabilities(
    unseen: DataFrame, nodes: DataFrame, contexts: DataFrame, order: int
) -> DataFrame:
    """Score unseen n-grams, backing off from the longest known context until one predicts the byte."""
    paths = _explode_depths(unseen, range(order + 1)).withColumn(
        "context", _context("gram")
    )

    def join_stats(depth_filter: str, broadcast: bool) -> DataFrame:
        tables = (
            table.filter(depth_filter).drop("depth") for table in (contexts, nodes)
        )
        by_context, by_ngram = map(F.broadcast, tables) if broadcast else tables
        return (
            paths.filter(depth_filter)
            .join(by_context, "context", "left")
            .join(by_ngram, "gram", "left")
        )

    # Broadcast the top two levels: every path ends there, and they have at most 256 + 256**2 nodes.
    steps = join_stats("depth <= 1", broadcast=True).union(
        join_stats("depth > 1", broadcast=False)
    )
    step = struct("depth", "count", "symbols", "mass", "excludes")
    path = sort_array(collect_list(step), asc=False)

    def make_state(log10: Column, excluded: Column, is_done: Column) -> Column:
        return struct(
            log10.alias("log10"), excluded.alias("excluded"), is_done.alias("is_done")
        )

    def back_off(acc: Column, node: Column) -> Column:
        prob = coalesce(node["count"], node["symbols"]) / (
            node["mass"] - acc["excluded"]
        )
        next_state = make_state(
            acc["log10"] + F.log10(prob), node["excludes"], node["count"].isNotNull()
        )
        return when(acc["is_done"] | node["mass"].isNull(), acc).otherwise(next_state)

    def finish(acc: Column) -> Column:
        unseen_symbols = when(acc["is_done"], 1).otherwise(
            _ALPHABET_SIZE - acc["excluded"]
        )
        return acc["log10"] - F.log10(unseen_symbols)

    initial_state = make_state(lit(0.0), lit(0).cast("bigint"), lit(False))
    log_prob = aggregate(path, initial_state, back_off, finish)
    return steps.groupBy("unit", "seen").agg(log_prob.alias("log10"))
