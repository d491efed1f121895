"""Jobs that update the two serving lookup tables from logged service replies."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from cabclock.operators import replies
from cabclock.operators.resolution import Lookups
from cabclock.operators.sizing import materialize_if_large
from cabclock.schemas import LOCATION_PAIR_COLUMNS
from cabclock.session import run_concurrently
from cabclock.sources.scratch import scratch_scope
from cabclock.sources.tables import KeyedTable


class StoredLookup(NamedTuple):
    """The tables for one service: the latest usable reply per key, and all unusable replies."""

    answers: KeyedTable
    unusable: KeyedTable
    is_usable: Column
    per_key: Callable[[DataFrame], DataFrame]

    def merge(self, parsed_df: DataFrame) -> None:
        """Upsert parsed replies, which may arrive out of order. No-op updates are not written."""
        with scratch_scope(self.answers.spark):
            # The raw body is only needed for unusable replies.
            parsed_df = materialize_if_large(
                parsed_df.withColumn("body", when(~self.is_usable, col("body")))
            )
            latest_df = self.per_key(parsed_df.filter(self.is_usable)).drop("fetches")
            run_concurrently(
                self.answers.spark,
                [
                    lambda: self.answers.upsert_news(latest_df),
                    lambda: self.unusable.upsert_news(
                        parsed_df.filter(~self.is_usable)
                    ),
                ],
            )

    def read(self) -> DataFrame:
        """Return the resolved entries, plus the unresolved keys with their ``fetches`` count.

        A query for resolved entries only does not scan the unusable replies.
        """
        resolved_df = self.answers.read()
        keys = self.answers.keys
        if not self.unusable.exists():
            return resolved_df.withColumn("fetches", lit(None).cast("bigint"))
        failed_df = self.per_key(self.unusable.read()).select(*keys, "fetches")
        unresolved_df = failed_df.join(resolved_df, keys, "left_anti")
        return resolved_df.unionByName(unresolved_df, allowMissingColumns=True)


def get_geocode_lookup(spark: SparkSession, folder: str) -> StoredLookup:
    return StoredLookup(
        KeyedTable(
            spark, f"{folder}/gazetteer", ["address_key"], replies.RECENCY_COLUMNS
        ),
        KeyedTable(spark, f"{folder}/unusable_geocode_replies", ["reply_id"]),
        replies.has_location(),
        replies.fetched_places,
    )


def get_route_distance_lookup(spark: SparkSession, folder: str) -> StoredLookup:
    return StoredLookup(
        KeyedTable(
            spark,
            f"{folder}/route_distances",
            LOCATION_PAIR_COLUMNS,
            replies.RECENCY_COLUMNS,
        ),
        KeyedTable(spark, f"{folder}/unusable_distance_replies", ["reply_id"]),
        replies.has_miles(),
        replies.fetched_routes,
    )


def load_lookups(spark: SparkSession, folder: str) -> Lookups:
    """Load a snapshot of the lookup tables. Streams reload them for each micro-batch."""
    geocode_lookup = get_geocode_lookup(spark, folder)
    route_lookup = get_route_distance_lookup(spark, folder)

    def load_snapshot() -> Lookups:
        return Lookups(geocode_lookup.read(), route_lookup.read(), reload=load_snapshot)

    return load_snapshot()


def update_gazetteer(geocode_replies: DataFrame, folder: str) -> DataFrame:
    """Merge replies into the geocode table and return it. Idempotent and order-independent."""
    geocode_lookup = get_geocode_lookup(geocode_replies.sparkSession, folder)
    geocode_lookup.merge(replies.read_locations(geocode_replies))
    return geocode_lookup.answers.read()


def update_route_distances(distance_replies: DataFrame, folder: str) -> DataFrame:
    """Merge replies into the route distance table, like ``update_gazetteer``, and return it."""
    route_lookup = get_route_distance_lookup(distance_replies.sparkSession, folder)
    route_lookup.merge(replies.parse_driving_miles(distance_replies))
    return route_lookup.answers.read()
