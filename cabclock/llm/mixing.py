"""Weighted source mixing by pivotal sampling (dependent rounding), using only Spark built-ins.

All documents in a source have the same expected copy count, set by the source's target. The integer
part is always taken. The fractional part is rounded pairwise: two documents randomly redistribute
their expected word counts until one has a full copy or none. Each step preserves their sum and both
expectations. The undecided document carries over to the next pair, first within a leaf of a few
dozen documents and then up an aggregation tree, so no task sees more than one node of a source.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cabclock.functions.draws import SEED
from cabclock.llm.corpus import KEY, Corpus
from cabclock.llm.tables import checkpoint, checkpoint_result
from cabclock.llm.words import WHITESPACE_CLASS


@dataclass(frozen=True)
class MixConfig:
    """Settings for source mixing.

    ``share`` is the output word count as a multiple of the corpus word count. ``most_copies`` caps
    the copies per document. ``fan_in`` is the typical number of documents per aggregation node.
    """

    share: float = 1.5
    most_copies: int = 2
    seed: int = SEED
    fan_in: int = 64

    def __post_init__(self):
        if self.share < 0 or self.most_copies < 1 or self.fan_in < 2:
            raise ValueError(
                "A recipe needs share >= 0, most_copies >= 1 and fan_in >= 2"
            )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with null last."""
    source_idx = row_number().over(W.orderBy(col("source").asc_nulls_last())) - 1
    weight = lit([float(weight) for weight in cycle])[source_idx % len(cycle)]
    return docs.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute the number of ``copies`` of each document to include in the mix.

    ``weights`` has ``source`` and ``weight`` columns. The word budget is split across sources by
    weight; whatever a source can't supply within ``most_copies`` is redistributed to the others,
    also by weight. Each source's sampled word count differs from its target by at most half of one
    of its documents. The plan is deterministic for a seed and input, regardless of partitioning.

    Returns one row per document with ``doc_id``, ``size`` in words, the source's ``source_size``
    and ``target``, ``taken`` (words sampled), ``copies`` and ``source``.

    A null source is treated as a regular source. Sources without a positive weight are not sampled,
    and multiple weights for a source are summed. Null and empty texts have no words and are never
    sampled; long texts are not truncated. Rows with null or duplicate ids are sampled as separate
    documents. Other columns are ignored, and empty input yields empty output.
    """
    return _build_plan(Corpus(docs), weights, config).drop(*KEY)


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each input row, unchanged, repeated by its copy count from ``plan_mix``."""
    corpus = Corpus(docs)
    sampled = checkpoint(
        _build_plan(corpus, weights, config).filter("copies > 0").select(*KEY, "copies")
    )
    copy_idx = explode(sequence(lit(1), "copies"))
    return corpus.restore(corpus.rows.join(sampled, KEY).select("row", copy_idx))


def _build_plan(corpus: Corpus, weights: DataFrame, config: MixConfig) -> DataFrame:
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(corpus.column("source").alias("source")).alias("pool")
    word_count = regexp_count("text", lit(f"[^{WHITESPACE_CLASS}]+")).cast("bigint")
    sizes = checkpoint(
        corpus.rows.select(*KEY, "doc_id", source_key, word_count.alias("size"))
    )
    targets = checkpoint(_compute_source_targets(sizes, weights, config))

    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    doc_rates = sizes.join(targets, "pool").withColumn("rate", rate)
    max_leaves = targets.agg(F.max("leaves")).first()[0] or 1
    extra_copies = checkpoint_result(
        corpus.spark, lambda: _sample_extra_copies(doc_rates, max_leaves, config)
    )

    copies = floor("rate") + coalesce("extra", lit(0))
    return doc_rates.join(extra_copies.withColumn("extra", lit(1)), KEY, "left").select(
        *KEY,
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.alias("copies"),
        "pool.source",
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute target word counts by closed-form water-filling over one row per source.

    Sources saturate in order of capacity per unit weight. For each source, assuming that exactly
    the preceding ones are saturated gives a candidate level in words per unit weight. No candidate
    exceeds the true level, so the maximum is the solution.
    """
    weights = weights.filter("weight > 0 AND NOT isnan(weight)")
    weights = weights.groupBy(struct("source").alias("pool")).agg(
        F.sum("weight").alias("weight")
    )
    sources = sizes.groupBy("pool").agg(
        F.sum("size").alias("source_size"),
        ceil(count("*") / config.fan_in).alias("leaves"),
    )
    weight = col("weight").cast("double")
    capacity = when(
        weight.isNotNull(), col("source_size") * config.most_copies
    ).otherwise(0)

    ordered_window = W.orderBy(capacity / weight, "pool")
    full_window = ordered_window.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    allocated = (
        F.sum(capacity).over(ordered_window.rowsBetween(W.unboundedPreceding, 0))
        - capacity
    )
    budget = F.sum("source_size").over(full_window) * float(config.share)
    remaining_weight = F.sum(weight).over(
        W.orderBy((capacity / weight).desc(), desc("pool"))
    )
    level = (budget - allocated) / remaining_weight
    levels = sources.join(weights, "pool", "left").withColumn("level", level)
    target = least(capacity, F.max("level").over(full_window) * weight)
    return levels.select("pool", "source_size", "leaves", target.alias("target"))


def _sample_extra_copies(
    doc_rates: DataFrame, max_leaves: int, config: MixConfig
) -> DataFrame:
    """Return the keys of documents whose sampling rate is rounded up to an extra copy."""
    mass = (col("rate") - floor("rate")) * col("size")
    undecided = doc_rates.filter(mass > 0).select(
        "pool",
        pmod(xxhash64(lit(config.seed), *KEY), "leaves").alias("node"),
        struct("size", *KEY, mass.alias("mass")).alias("entry"),
    )
    height = 1
    while config.fan_in ** (height - 1) < max_leaves:
        height += 1

    selected = []
    for level in range(height):
        # Process large documents first, while enough mass remains to round them.
        entries = sort_array(collect_list("entry"), asc=False)
        nodes = undecided.groupBy("pool", "node").agg(entries.alias("entries"))
        outcome = _pivotal_sample(col("entries"), config.seed, level).alias("outcome")
        nodes = checkpoint(nodes.select("pool", "node", outcome))
        selected.append(nodes.select(inline("outcome.won")))
        parent = expr(f"node DIV {config.fan_in}").alias("node")
        undecided = nodes.select("pool", parent, col("outcome.open").alias("entry"))
    selected.append(undecided.select("entry.*").filter("2 * mass >= size"))
    return reduce(DataFrame.union, selected).select(KEY)


def _pivotal_sample(entries: Column, seed: int, level: int) -> Column:
    """Reduce a node's entries to those selected (``won``) and one left undecided (``open``)."""

    def round_pair(state: Column, incoming: Column) -> Column:
        pivot = state["open"]
        mass = pivot["mass"] + incoming["mass"]

        def transfer_mass(recipient: Column, donor: Column) -> Column:
            is_full = mass >= recipient["size"]
            undecided = when(is_full, donor.withField("mass", mass - recipient["size"]))
            selected = when(is_full, array_append(state["won"], recipient)).otherwise(
                state["won"]
            )
            return _sampling_state(
                undecided.otherwise(recipient.withField("mass", mass)), selected
            )

        max_mass = least(pivot["size"], mass)
        min_mass = mass - least(incoming["size"], mass)
        hash_bits = xxhash64(lit(seed), lit(level), *(incoming[name] for name in KEY))
        uniform = shiftrightunsigned(hash_bits, 11) / 2.0**53
        pivot_gains = uniform * (max_mass - min_mass) < pivot["mass"] - min_mass
        return when(pivot_gains, transfer_mass(pivot, incoming)).otherwise(
            transfer_mass(incoming, pivot)
        )

    empty_array = F.slice(array(entries[0]), 1, 0)
    return aggregate(
        F.slice(entries, 2, size(entries)),
        _sampling_state(entries[0], empty_array),
        round_pair,
    )


def _sampling_state(undecided: Column, selected: Column) -> Column:
    return struct(undecided.alias("open"), selected.alias("won"))
