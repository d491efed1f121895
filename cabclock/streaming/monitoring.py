"""Streaming metrics: demand by origin, duration statistics and zone speeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, count, count_if, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from cabclock.functions.addresses import address_key
from cabclock.functions.clock import hour_start
from cabclock.functions.numeric import sample_stddev
from cabclock.operators.features import filter_valid_durations
from cabclock.operators.joins import lookup_join
from cabclock.operators.outliers import DEFAULT_STDDEV_FACTOR
from cabclock.operators.replies import has_location
from cabclock.operators.sizing import stored
from cabclock.operators.traffic import zone_speeds
from cabclock.sources.tables import KeyedTable, Table
from cabclock.streaming import batches


def demand_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output}/demand", ["hour_start", "origin_key"], day_of="hour_start"
    )


def demand_stream(
    requests: DataFrame,
    geocodes: DataFrame | Table,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain deduplicated request counts per hour and origin in ``demand_table``.

    If ``geocodes`` is the stored lookup table, each row's ``located`` flag reflects that table as
    of the row's latest request.
    """
    spark = requests.sparkSession
    dedup_table = batches.DeduplicationTable(
        spark, f"{output}/counted", ["request_id"], "hour_start"
    )
    demand = demand_table(spark, output)
    geocodes = geocodes if isinstance(geocodes, Table) else stored(geocodes)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_requests = dedup_table.append(dedup_table.unseen(batch), batch_id)
        counts = new_requests.groupBy(demand.keys).agg(
            count("*").alias("requests"),
            count_if("flexible").alias("flexible_requests"),
        )
        if demand.exists():
            previous_counts = demand.read_days(new_requests, "hour_start")
            totals = (
                (counts[name] + zeroifnull(previous_counts[name])).alias(name)
                for name in ("requests", "flexible_requests")
            )
            counts = counts.join(previous_counts, demand.keys, "left").select(
                *demand.keys, *totals
            )
        current_geocodes = geocodes.read() if isinstance(geocodes, Table) else geocodes
        location_flags = current_geocodes.select("address_key", has_location()).toDF(
            "origin_key", "located"
        )
        enriched = lookup_join(counts, location_flags, ["origin_key"], "hour_start")
        demand.upsert(enriched.fillna({"located": False}), batch_id)

    keyed_requests = requests.select(
        "request_id",
        hour_start("requested_at").alias("hour_start"),
        coalesce(address_key("origin"), lit("")).alias("origin_key"),
        "flexible",
    )
    return batches.start(keyed_requests, process_batch, output, every)


def duration_stats_stream(
    trips: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain one row in ``output/stats``: duration mean, standard deviation and outlier bounds."""
    table = Table(trips.sparkSession, f"{output}/stats")
    mean = avg("min_duration")
    std = sample_stddev("min_duration")
    stats = filter_valid_durations(trips).agg(
        count("*").alias("trips"),
        mean.alias("mean_minutes"),
        std.alias("std_minutes"),
        (mean - DEFAULT_STDDEV_FACTOR * std).alias("lower_bound"),
        (mean + DEFAULT_STDDEV_FACTOR * std).alias("upper_bound"),
    )
    return batches.start(
        stats, lambda batch, _: table.replace(batch), output, every, mode="complete"
    )


def speeds_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/speeds", ["pickup_zone_id", "window_start"])


def zone_speeds_stream(
    trips: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``speeds_table``, upserting only the windows that each batch updates.

    Late trips are never dropped, so every window stays in Spark's state store. The state grows by
    48 small rows per zone per day, independent of the number of trips.
    """
    table = speeds_table(trips.sparkSession, output)

    def process_batch(updated_windows: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # Spark commits state while computing a batch, so a replayed batch must still be run.
            updated_windows.write.format("noop").mode("append").save()
        else:
            table.upsert(updated_windows, batch_id)

    return batches.start(
        zone_speeds(trips), process_batch, output, every, mode="update"
    )
