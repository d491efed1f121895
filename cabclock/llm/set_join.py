"""An exact Jaccard self-join of sets, partitioned into blocks of bounded size.

Every set is indexed in one block, chosen by its blocking key ``family``: the minimum hash of its
more frequent tokens. It then probes only the blocks whose index contains one of its prefix tokens,
which is usually just its own. Each pair is found exactly once, in the block of its smaller set, and
pairs are never shuffled out of the task that finds them.
"""

from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cabclock.llm.components import connected_components
from cabclock.llm.set_index import Sets, join_block
from cabclock.llm.tables import checkpoint, with_group_aggregates
from cabclock.llm.tasks import make_batch_builder

_SET_COLUMNS = ["set_id", "size", "weight", "family", "tokens"]
_JOIN_RESULT_SCHEMA = "set_id bigint, root bigint, links bigint"

# Fixed per-set overhead, in tokens, which limits how many tiny sets fit in one block.
_OVERHEAD_TOKENS = 50


@dataclass(frozen=True)
class SetJoin:
    """A Jaccard self-join over sets with columns ``set_id``, ``size``, ``weight`` and ``tokens``.

    ``tokens`` are distinct hashes and may omit those unique to one set. A task holds about
    ``block_tokens`` indexed tokens and twice as many probe tokens.
    """

    threshold: Fraction
    block_tokens: int

    def could_match(self) -> Column:
        """Return whether a set shares enough tokens with all other sets combined to have a match."""
        return size("tokens") >= _fraction_of_size(self.threshold)

    def components_and_links(self, sets: DataFrame) -> DataFrame:
        """Return ``set_id``, ``component`` and total match weight (``links``) for each matched set.

        Every matching pair is counted, so the cost is quadratic in the size of a similar group.
        """
        joined = self._join(self._in_blocks(self._ordered(sets)))
        match_weights = joined.groupBy("set_id").agg(F.sum("links").alias("links"))
        return match_weights.join(_find_components(joined), "set_id", "left")

    def components(self, sets: DataFrame) -> DataFrame:
        """Return ``set_id`` and ``component``, excluding the minimum id of each component.

        A ``family`` too large for one block is first pre-clustered with a few probes per set. Each
        large cluster gets a ``crowd`` id, and its members skip probing each other in the full join.
        This makes the cost for a large group of near duplicates linear rather than quadratic.
        """
        ordered = self._ordered(sets)
        blocked = self._in_blocks(ordered)
        if blocked.filter("is_split").isEmpty():
            return _find_components(self._join(blocked))

        preclustered = _find_components(
            self._join(blocked.filter("is_split"), scouting=True)
        )
        roots = preclustered.select(
            col("component").alias("set_id"), "component"
        ).distinct()
        members = checkpoint(ordered.join(preclustered.union(roots), "set_id"))
        clusters = with_group_aggregates(members, ["component"], total=F.sum("load"))
        clusters = clusters.filter(col("total") > self.block_tokens // 2)
        clusters = clusters.select("set_id", col("component").alias("crowd"))
        regrouped = checkpoint(ordered.drop("crowd").join(clusters, "set_id", "left"))
        joined = self._join(self._in_blocks(regrouped))
        return _find_components(joined.select("set_id", "root").union(preclustered))

    def _ordered(self, sets: DataFrame) -> DataFrame:
        """Return the sets that could match, with shared tokens sorted by ascending frequency."""
        metadata_cols = ["set_id", "size", "weight"]
        tokens = sets.select("set_id", explode("tokens").alias("token"))
        shared_tokens = checkpoint(tokens.groupBy("token").count().filter("count > 1"))
        by_frequency = sort_array(collect_list(struct("count", "token")))["token"]
        ordered = (
            tokens.join(shared_tokens, "token")
            .groupBy("set_id")
            .agg(by_frequency.alias("tokens"))
        )
        suffix_length = _fraction_of_size(self.threshold)
        return checkpoint(
            ordered.join(sets.select(metadata_cols), "set_id")
            .filter(self.could_match())
            .withColumn(
                "family", array_min(F.slice("tokens", -suffix_length, suffix_length))
            )
            .withColumn("load", size("tokens") + _OVERHEAD_TOKENS)
            .withColumn("crowd", lit(None).cast("bigint"))
        )

    def _in_blocks(self, sets: DataFrame) -> DataFrame:
        """Assign each set to a block.

        Small ``family`` groups share blocks. Large ones and clusters (``crowd``) are salted across
        dedicated blocks.
        """
        n_shared_blocks = (
            sets.agg(F.sum("load")).first()[0] or 0
        ) // self.block_tokens + 1
        group_key = struct(
            "crowd", when(col("crowd").isNull(), col("family")).alias("family")
        )
        sets = with_group_aggregates(
            sets.withColumn("kin", group_key), ["kin"], total=F.sum("load")
        )
        is_split = col("crowd").isNotNull() | (col("total") > self.block_tokens)
        salt = pmod(xxhash64("set_id"), ceil(col("total") / self.block_tokens))
        shared_block = pmod(xxhash64("family"), lit(n_shared_blocks))
        block = when(is_split, xxhash64("kin", salt)).otherwise(shared_block)
        return checkpoint(
            sets.select(
                *_SET_COLUMNS,
                "load",
                "crowd",
                is_split.alias("is_split"),
                block.alias("block"),
            )
        )

    def _visits(self, sets: DataFrame, scouting: bool) -> DataFrame:
        """Return ``set_id``, ``load`` and ``block`` for every block that a set must probe.

        With ``scouting``, a set probes only its own block and each prefix token's first block.
        """
        index_fraction = 2 * self.threshold / (1 + self.threshold)
        blocks = array(F.min("block")) if scouting else sort_array(collect_set("block"))
        token_blocks = sets.select(
            _prefix_tokens(index_fraction), col("crowd").alias("host"), "block"
        )
        token_blocks = checkpoint(
            token_blocks.groupBy("token", "host").agg(blocks.alias("blocks"))
        )
        assignments = (
            sets.select(_prefix_tokens(self.threshold), "set_id", "load", "crowd")
            .join(token_blocks, "token")
            .filter("crowd IS NULL OR crowd IS DISTINCT FROM host")
            .select("set_id", "load", "blocks")
            .distinct()
            .select("set_id", "load", explode("blocks").alias("block"))
        )
        if scouting:
            assignments = assignments.union(sets.select(assignments.columns))
        return checkpoint(assignments.distinct())

    def _join(self, sets: DataFrame, scouting: bool = False) -> DataFrame:
        """Join each block with its probes, replicating hot blocks and salting their probes."""
        assignments = self._visits(sets, scouting)
        n_replicas = ceil(F.sum("load") / (2 * self.block_tokens)).alias("sittings")
        replica_counts = checkpoint(assignments.groupBy("block").agg(n_replicas))
        build_side = sets.join(replica_counts, "block").select(
            "block",
            explode(expr("sequence(0, sittings - 1)")).alias("sitting"),
            *_SET_COLUMNS,
        )
        probe_side = assignments.join(replica_counts, "block").join(
            sets.select(_SET_COLUMNS), "set_id"
        )
        probe_side = probe_side.select(
            "block", pmod(F.hash("set_id"), "sittings"), *_SET_COLUMNS
        )
        probe_side = probe_side.toDF(*build_side.columns)
        threshold = self.threshold
        to_batch = make_batch_builder(_JOIN_RESULT_SCHEMA)

        def join_cogroup(indexed: pa.Table, probes: pa.Table) -> pa.Table:
            return pa.table(
                to_batch(join_block(Sets.of(indexed), Sets.of(probes), threshold))
            )

        cogrouped = build_side.groupBy("block", "sitting").cogroup(
            probe_side.groupBy("block", "sitting")
        )
        return checkpoint(cogrouped.applyInArrow(join_cogroup, _JOIN_RESULT_SCHEMA))


def _fraction_of_size(fraction: Fraction) -> Column:
    """Compute ``ceil(size * fraction)`` using integer arithmetic."""
    numerator, denominator = fraction.as_integer_ratio()
    return expr(f"(size * {numerator} + {denominator - 1}) DIV {denominator}").cast(
        "int"
    )


def _prefix_tokens(overlap_fraction: Fraction) -> Column:
    """Explode the prefix tokens. Any set overlapping by this fraction of ``size`` contains one."""
    length = greatest(size("tokens") - _fraction_of_size(overlap_fraction) + 1, lit(0))
    return explode(F.slice("tokens", 1, length)).alias("token")


def _find_components(joined: DataFrame) -> DataFrame:
    return connected_components(joined.select("set_id", "root")).toDF(
        "set_id", "component"
    )
