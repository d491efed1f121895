"""Answer requests while updating the lookup tables from streaming map service replies."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from cabclock.functions.clock import ClockConfig
from cabclock.jobs.lookups import (
    StoredLookup,
    get_geocode_lookup,
    get_route_distance_lookup,
)
from cabclock.models.forest import Forest
from cabclock.operators import replies
from cabclock.operators.advice import with_eta
from cabclock.operators.as_of import resolve_requests_as_of
from cabclock.operators.joins import lookup_join
from cabclock.operators.resolution import with_request_features
from cabclock.session import run_concurrently
from cabclock.sources.scratch import materialize
from cabclock.sources.tables import Table
from cabclock.streaming import batches

TRACED_ANSWER_COLUMNS = (
    "request_id",
    "status",
    "origin_reply_id",
    "dest_reply_id",
    "distance_reply_id",
    "driving_miles",
    "eta_minutes",
)


class ReplyHistory(NamedTuple):
    """A lookup and a history table of its superseded usable replies, stored by day superseded.

    A superseded reply applies only to requests logged before its ``superseded_at``. A batch of
    recent requests therefore reads just the lookup and the last few days of changes, regardless of
    the size of the log.
    """

    lookup: StoredLookup
    superseded: Table

    @classmethod
    def of(cls, lookup: StoredLookup, path: str) -> "ReplyHistory":
        return cls(lookup, Table(lookup.answers.spark, path, day_of="superseded_at"))

    def learn(self, parsed: DataFrame, batch_id: int) -> None:
        """Merge replies into the lookup, archiving superseded ones first so replays are safe."""
        parsed = materialize(parsed)
        if not (
            parsed.isEmpty()
            and self.lookup.answers.exists()
            and self.superseded.exists()
        ):
            self.superseded.append(self._displaced_by(parsed), batch_id)
            self.lookup.merge(parsed)

    def replies_for(self, requests: DataFrame) -> DataFrame:
        """Return all replies that could be the latest for their key as of any request's log time."""
        historical = self.superseded.read_since(requests, "logged_at").drop(
            "superseded_at"
        )
        return self.lookup.answers.read().unionByName(historical)

    def _displaced_by(self, parsed: DataFrame) -> DataFrame:
        current = self.lookup.answers
        keys = self.lookup.answers.keys
        columns = self.lookup.per_key(parsed).drop("fetches").columns
        candidates = parsed.filter(self.lookup.is_usable).select(columns)
        if current.exists():
            existing = current.read().join(
                candidates.select(keys).distinct(), keys, "left_semi"
            )
            candidates = candidates.unionByName(existing)
        recency = struct(*replies.RECENCY_COLUMNS)
        latest = candidates.groupBy(keys).agg(F.max(recency).alias("newest"))
        return (
            lookup_join(candidates, latest, keys, "reply_id", "inner")
            .filter(recency < col("newest"))
            .select(*columns, col("newest.fetched_at").alias("superseded_at"))
        )


def answer_stream_with_lookup_updates(
    requests: DataFrame,
    geocode_replies: DataFrame,
    distance_replies: DataFrame,
    model: Forest,
    output: str,
    every: str | None = None,
    clocks: ClockConfig = ClockConfig(),
) -> StreamingQuery:
    """Update ``output/lookups`` and append each request's answer to ``output/answers``.

    Each answer uses exactly the replies fetched as of the request's ``logged_at`` and records their
    IDs. Results are therefore independent of batch boundaries, provided no reply is delivered later
    than a request logged after it. To preserve that ordering, read the replies without a limit on
    files per batch.
    """
    spark = requests.sparkSession
    lookup_dir = f"{output}/lookups"
    geocodes = ReplyHistory.of(
        get_geocode_lookup(spark, lookup_dir), f"{lookup_dir}/superseded_locations"
    )
    routes = ReplyHistory.of(
        get_route_distance_lookup(spark, lookup_dir), f"{lookup_dir}/superseded_miles"
    )
    answers = batches.request_dedup_table(spark, f"{output}/answers")
    model.load()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        parsed_locations = replies.read_locations(
            batches.demultiplex_batch(batch, "geocode")
        )
        parsed_distances = replies.parse_driving_miles(
            batches.demultiplex_batch(batch, "distance")
        )
        new_requests, *_ = run_concurrently(
            spark,
            [
                lambda: materialize(
                    answers.unseen(batches.demultiplex_batch(batch, "request"))
                ),
                lambda: geocodes.learn(parsed_locations, batch_id),
                lambda: routes.learn(parsed_distances, batch_id),
            ],
        )
        locations = geocodes.replies_for(new_requests)
        distances = routes.replies_for(new_requests)
        features = with_request_features(
            resolve_requests_as_of(new_requests, locations, distances), clocks=clocks
        )
        new_answers = with_eta(features, model).select(
            *TRACED_ANSWER_COLUMNS, "requested_at"
        )
        answers.append(new_answers, batch_id)

    multiplexed = batches.multiplex_streams(
        request=requests, geocode=geocode_replies, distance=distance_replies
    )
    return batches.start(multiplexed, process_batch, output, every)
