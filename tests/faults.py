"""Fault injection that simulates worker loss while jobs are running."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

_POLL_SECONDS = 0.005


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[list[int]]:
    """Report the only host as lost whenever a new shuffle has output, and yield those shuffle IDs.

    Spark then unregisters all shuffle output and reruns the map tasks when it is next needed.
    """
    context = spark.sparkContext._jsc.sc()
    tracker = context.env().mapOutputTracker()
    scheduler = context.dagScheduler()
    host = context.env().blockManager().blockManagerId().host()
    lost_shuffle_ids, stop_event = [], Event()

    def get_shuffle_ids() -> list[int]:
        return [
            int(key) for key in tracker.shuffleStatuses().keys().mkString(" ").split()
        ]

    def inject_faults(last_seen_id: int) -> None:
        while not stop_event.wait(_POLL_SECONDS):
            latest_id = max(get_shuffle_ids(), default=-1)
            if latest_id > last_seen_id and tracker.getNumAvailableOutputs(latest_id):
                scheduler.workerRemoved("worker", host, "lost on purpose")
                lost_shuffle_ids.append(last_seen_id := latest_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_faults, max(get_shuffle_ids(), default=-1))
        try:
            yield lost_shuffle_ids
        finally:
            stop_event.set()
            future.result()
