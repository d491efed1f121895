"""Point-in-time request resolution, using only the service replies fetched by each request's arrival."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from cabclock.operators import resolution
from cabclock.operators.replies import RECENCY_COLUMNS
from cabclock.operators.running import RunningAggregate, with_running_aggregates
from cabclock.operators.sizing import GROUP_LIMIT, stored
from cabclock.schemas import LOCATION_PAIR_COLUMNS


def resolve_requests_as_of(
    requests: DataFrame,
    locations: DataFrame,
    distances: DataFrame,
    group_limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Resolve requests like ``resolve_requests``, but as of each request's ``logged_at``.

    ``requests`` must be deduplicated. ``locations`` and ``distances`` must contain valid replies,
    including every reply that was the latest at any of those times. The IDs of the matched replies
    are returned in ``origin_reply_id``, ``dest_reply_id`` and ``distance_reply_id``.
    """
    df = resolution.with_address_keys(requests)
    for key, prefix in (("origin_key", "origin"), ("destination_key", "dest")):
        replies = locations.select(
            col("address_key").alias(key), *RECENCY_COLUMNS, "lat", "lng"
        )
        reply_cols = {
            f"{prefix}_{name}": col(f"reply.{name}")
            for name in ("reply_id", "lat", "lng")
        }
        df = (
            _with_latest_reply(df, replies, [key], group_limit)
            .withColumns(reply_cols)
            .drop("reply")
        )
    replies = distances.select(
        *LOCATION_PAIR_COLUMNS, *RECENCY_COLUMNS, "driving_miles"
    )
    resolved_df = _with_latest_reply(
        df, replies, LOCATION_PAIR_COLUMNS, group_limit
    ).select(
        *df.columns,
        col("reply.reply_id").alias("distance_reply_id"),
        "reply.driving_miles",
    )
    return resolved_df.withColumn("status", resolution.status())


def _with_latest_reply(
    requests: DataFrame, replies: DataFrame, join_keys: Sequence[str], group_limit: int
) -> DataFrame:
    """As-of join each request to its latest reply, added as a ``reply`` struct.

    Requests and replies are unioned into one timeline per key and the latest reply is
    forward-filled, so a request never matches more than one reply.
    """
    join_keys, requests = list(join_keys), stored(requests)
    has_keys = expr(" AND ".join(f"{key} IS NOT NULL" for key in join_keys))
    request_events = requests.filter(has_keys).withColumns(
        {"time": col("logged_at"), "is_request": lit(True), "id": col("request_id")}
    )
    reply_events = replies.join(
        request_events.select(join_keys).distinct(), join_keys, "left_semi"
    ).select(
        *join_keys,
        col("fetched_at").alias("time"),
        lit(False).alias("is_request"),
        col("reply_id").alias("id"),
        struct(*replies.drop(*join_keys).columns).alias("reply"),
    )
    timeline = request_events.unionByName(
        stored(reply_events), allowMissingColumns=True
    )
    order_by = ["time", "is_request", "id"]
    filled_df = with_running_aggregates(
        timeline, join_keys, order_by, [RunningAggregate("reply", F.max)], group_limit
    )
    matched_df = filled_df.filter("is_request").drop(*order_by)
    return matched_df.unionByName(requests.filter(~has_keys), allowMissingColumns=True)
