"""Resolve free-text requests to coordinates and driving miles, and report missing lookups."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from cabclock.functions.addresses import address_key
from cabclock.functions.clock import ClockConfig, calendar_features
from cabclock.functions.geo import haversine_miles
from cabclock.operators import replies
from cabclock.operators.features import with_distances
from cabclock.operators.joins import lookup_join
from cabclock.operators.running import RunningAggregate, with_running_aggregates
from cabclock.operators.sizing import GROUP_LIMIT, stored
from cabclock.schemas import LOCATION_PAIR_COLUMNS
from cabclock.session import run_concurrently
from cabclock.sources.scratch import materialize

# Maps each free-text address column of a request to the prefix of its lookup columns.
_ENDPOINT_PREFIXES = {"origin": "origin", "destination": "dest"}


@dataclass(frozen=True)
class Lookups:
    """Lookup tables: ``places`` (address_key, lat, lng), ``routes`` (location pair, driving_miles).

    A key whose fetches all failed has null values and its ``fetches`` count. Persisted lookups
    can be refreshed with ``reload``.
    """

    places: DataFrame
    routes: DataFrame
    reload: Callable[[], "Lookups"] | None = None

    @classmethod
    def from_replies(
        cls, geocode_replies: DataFrame, distance_replies: DataFrame
    ) -> "Lookups":
        """Build both lookup tables from the reply logs."""
        return cls(
            replies.fetched_places(replies.read_locations(geocode_replies)),
            replies.fetched_routes(replies.parse_driving_miles(distance_replies)),
        )

    def at_rest(self) -> "Lookups":
        """Return file-backed lookups, which are cheap to size and to re-read."""
        writes = (partial(stored, table) for table in (self.places, self.routes))
        return Lookups(*run_concurrently(self.places.sparkSession, writes))

    def answered(self) -> "Lookups":
        """Filter to the keys that have a location or driving miles."""
        places = self.places.filter(replies.has_location()).drop("fetches")
        return Lookups(places, self.routes.filter(replies.has_miles()).drop("fetches"))

    def for_each_batch(self) -> Callable[[], "Lookups"]:
        """Return a micro-batch loader: the latest lookups if persisted, else a fixed snapshot."""
        if self.reload:
            return self.reload
        snapshot = self.answered().at_rest()
        return lambda: snapshot


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Return one row per request. Duplicates are exact copies, so they are combined map-side."""
    return requests.drop("logged_at").distinct()


def with_address_keys(requests: DataFrame) -> DataFrame:
    return requests.withColumns(
        {f"{endpoint}_key": address_key(endpoint) for endpoint in _ENDPOINT_PREFIXES}
    )


def join_places(
    df: DataFrame, places: DataFrame, salt_col: str, probe: DataFrame | None = None
) -> DataFrame:
    """Join ``places`` on both address keys, prefixing its columns ``origin_`` and ``dest_``."""
    places = stored(places.drop(*replies.RECENCY_COLUMNS))
    for endpoint, prefix in _ENDPOINT_PREFIXES.items():
        renames = {name: f"{prefix}_{name}" for name in places.columns}
        endpoint_places = places.withColumnsRenamed(
            renames | {"address_key": f"{endpoint}_key"}
        )
        df = lookup_join(
            df, endpoint_places, [f"{endpoint}_key"], salt_col, probe=probe
        )
    return df


def locate_requests(requests: DataFrame, places: DataFrame) -> DataFrame:
    """Deduplicate requests and add origin and destination coordinates where known."""
    keyed = with_address_keys(deduplicate_requests(requests))
    return join_places(keyed, places, "request_id", probe=with_address_keys(requests))


def has_both_locations() -> Column:
    return col("origin_lat").isNotNull() & col("dest_lat").isNotNull()


def with_miles(geocoded: DataFrame, routes: DataFrame, salt_col: str) -> DataFrame:
    return lookup_join(
        geocoded, routes.drop(*replies.RECENCY_COLUMNS), LOCATION_PAIR_COLUMNS, salt_col
    )


def status() -> Column:
    """Return a status naming the request's first failed lookup, or ``ok``."""
    return (
        when(col("origin_lat").isNull(), "no_origin")
        .when(col("dest_lat").isNull(), "no_destination")
        .when(~replies.has_miles(), "no_distance")
        .otherwise("ok")
    )


def _join_lookups(requests: DataFrame, lookups: Lookups) -> DataFrame:
    lookups = lookups.at_rest()
    return with_miles(
        locate_requests(requests, lookups.places), lookups.routes, "request_id"
    )


def resolve_requests(requests: DataFrame, lookups: Lookups) -> DataFrame:
    """Return one row per request with its lookup values and a ``status`` naming the first miss.

    The ``requested_at`` column is optional. It defaults to null, which means the current time.
    """
    if "requested_at" not in requests.columns:
        requests = requests.withColumn("requested_at", lit(None).cast("timestamp_ntz"))
    return _join_lookups(requests, lookups.answered()).withColumn("status", status())


def resolve_and_materialize(requests: DataFrame, lookups: Lookups) -> DataFrame:
    """Materialize ``resolve_requests`` to scratch storage for reuse by several outputs.

    The raw addresses make up most of a row's size, so they are kept only for unresolved requests.
    """
    address_exprs = (
        f"if(status = 'ok', NULL, {endpoint}) AS {endpoint}"
        for endpoint in _ENDPOINT_PREFIXES
    )
    request_cols = ("request_id", "requested_at", "flexible", *address_exprs)
    resolved = resolve_requests(requests, lookups)
    return materialize(
        resolved.selectExpr(
            *request_cols, *LOCATION_PAIR_COLUMNS, "driving_miles", "status"
        )
    )


def with_route_features(
    routes: DataFrame, miles_col: str = "driving_miles"
) -> DataFrame:
    """Add the eight features that don't depend on the departure time.

    Routed miles are a proxy for the metered miles that the model was trained on.
    """
    trip_cols = {
        "pickup_longitude": col("origin_lng"),
        "pickup_latitude": col("origin_lat"),
        "dropoff_longitude": col("dest_lng"),
        "dropoff_latitude": col("dest_lat"),
        "trip_distance": col(miles_col),
    }
    return with_distances(routes.withColumns(trip_cols))


def with_request_features(
    resolved: DataFrame,
    miles_col: str = "driving_miles",
    clocks: ClockConfig = ClockConfig(),
) -> DataFrame:
    """Add all ten features. At least one is null for an unresolved request."""
    calendar = calendar_features(clocks.city_time("requested_at"))
    return with_route_features(resolved, miles_col).withColumns(calendar)


def get_answerable_requests(
    resolved: DataFrame, clocks: ClockConfig = ClockConfig()
) -> DataFrame:
    """Return the fully resolved requests with their ten features."""
    return with_request_features(resolved.filter(replies.has_miles()), clocks=clocks)


def get_unresolved_requests(resolved: DataFrame) -> DataFrame:
    """Return the unresolved requests with their raw addresses and status."""
    return resolved.filter(~replies.has_miles()).select(
        "request_id", "requested_at", "origin", "destination", "status"
    )


def get_lookup_states(requests: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the unresolved requests with the state of each lookup."""

    def lookup_state(value_col: str, fetches_col: str) -> Column:
        miss_reason = when(col(fetches_col).isNull(), "never_fetched").otherwise(
            "unusable"
        )
        return when(col(value_col).isNull(), miss_reason).otherwise("ok")

    endpoint_states = (
        when(col(f"{endpoint}_key").isNull(), "blank")
        .otherwise(lookup_state(f"{prefix}_lat", f"{prefix}_fetches"))
        .alias(f"{endpoint}_state")
        for endpoint, prefix in _ENDPOINT_PREFIXES.items()
    )
    distance_state = when(
        has_both_locations(), lookup_state("driving_miles", "fetches")
    ).alias("distance_state")
    resolved = _join_lookups(
        requests.select("request_id", *_ENDPOINT_PREFIXES), lookups
    )
    return resolved.filter(~replies.has_miles()).select(
        "request_id", *_ENDPOINT_PREFIXES, *endpoint_states, distance_state
    )


def _explode_endpoints(requests: DataFrame) -> DataFrame:
    """Explode requests to one row per endpoint: ``trip_end``, raw ``text`` and ``address_key``."""
    keyed = with_address_keys(deduplicate_requests(requests.drop("flexible")))
    endpoints = (
        struct(
            lit(endpoint).alias("trip_end"),
            col(endpoint).alias("text"),
            col(f"{endpoint}_key").alias("address_key"),
        )
        for endpoint in _ENDPOINT_PREFIXES
    )
    return keyed.select(
        "request_id", "requested_at", "origin_key", inline(array(*endpoints))
    )


def _failed_fetches() -> Column:
    return coalesce("fetches", lit(0)).alias("failed_fetches")


def build_geocode_worklist(requests: DataFrame, places: DataFrame) -> DataFrame:
    """Return the requested address keys that have no location, with their request counts."""
    duplicates_origin = (col("trip_end") != "origin") & col("address_key").eqNullSafe(
        col("origin_key")
    )
    spellings = (
        _explode_endpoints(requests)
        .filter(col("address_key").isNotNull())
        .groupBy("address_key", "text")
        .agg(
            count_if(~duplicates_origin).alias("requests"),
            F.max("requested_at").alias("last"),
        )
    )
    request_stats = spellings.groupBy("address_key").agg(
        F.sum("requests").alias("requests"),
        count("*").alias("spellings"),
        F.max("last").alias("last_requested_at"),
    )
    missing = request_stats.join(places, "address_key", "left").filter(
        ~replies.has_location()
    )
    return missing.select(*request_stats.columns, _failed_fetches())


def build_distance_worklist(requests: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the requested location pairs that have no driving miles, with their request counts."""
    geocoded = locate_requests(
        requests.select("request_id", *_ENDPOINT_PREFIXES), lookups.places
    )
    request_stats = (
        geocoded.filter(has_both_locations())
        .groupBy(*LOCATION_PAIR_COLUMNS)
        .agg(
            count("*").alias("requests"), F.min("request_id").alias("first_request_id")
        )
    )
    missing = request_stats.join(
        lookups.routes, list(LOCATION_PAIR_COLUMNS), "left"
    ).filter(~replies.has_miles())
    return missing.select(*request_stats.columns, _failed_fetches())


def locations_as_of(
    requests: DataFrame, locations: DataFrame, group_limit: int = GROUP_LIMIT
) -> DataFrame:
    """As-of join each endpoint to its location at request time, adding how far it has moved since.

    Replies and requests are unioned into one timeline per address key, and the latest reply is
    forward-filled. No request endpoint is ever matched to more than one reply.
    """
    reply_events = locations.filter(
        replies.has_location() & isnotnull("address_key")
    ).selectExpr(
        "address_key",
        "fetched_at AS time",
        "reply_id AS id",
        f"struct({', '.join(replies.RECENCY_COLUMNS)}, lat, lng) AS known",
    )
    request_events = _explode_endpoints(requests).selectExpr(
        "coalesce(address_key, '') AS address_key",
        "requested_at AS time",
        "request_id AS id",
        "trip_end",
    )
    timeline = stored(
        reply_events.unionByName(request_events, allowMissingColumns=True)
    )
    # A reply has a null trip_end, so it sorts before requests with the same timestamp.
    filled = with_running_aggregates(
        timeline.withColumn("coming", col("known")),
        ["address_key"],
        ["time", "trip_end", "id"],
        [
            RunningAggregate("known", F.max),
            RunningAggregate("coming", F.max, descending=True),
        ],
        group_limit,
    )
    endpoints = filled.filter("trip_end IS NOT NULL")
    return endpoints.withColumn("newest", coalesce("coming", "known")).select(
        col("id").alias("request_id"),
        "trip_end",
        "known.reply_id",
        "known.lat",
        "known.lng",
        haversine_miles("known.lat", "known.lng", "newest.lat", "newest.lng").alias(
            "moved_miles"
        ),
    )
