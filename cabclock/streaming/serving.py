"""Answer each streaming request exactly once.

Stored lookups are reloaded for every micro-batch, so a running stream picks up new addresses.
"""

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from cabclock.functions.clock import ClockConfig
from cabclock.models.forest import Forest
from cabclock.models.store import ModelStore
from cabclock.operators import advice, resolution
from cabclock.operators.resolution import Lookups
from cabclock.session import run_concurrently
from cabclock.streaming import batches


def _start_serving_stream(
    requests: DataFrame,
    lookups: Lookups,
    build_answers: Callable[[DataFrame], DataFrame],
    output: str,
    every: str | None,
) -> StreamingQuery:
    answers = batches.request_dedup_table(requests.sparkSession, f"{output}/answers")
    get_lookups = lookups.for_each_batch()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        resolved = resolution.resolve_requests(answers.unseen(batch), get_lookups())
        answers.append(build_answers(resolved), batch_id)

    return batches.start(requests.drop("logged_at"), process_batch, output, every)


def answer_stream(
    requests: DataFrame,
    lookups: Lookups,
    model: Forest,
    output: str,
    every: str | None = None,
    clocks: ClockConfig = ClockConfig(),
) -> StreamingQuery:
    """Append each request's status and ETA to ``output/answers``."""
    model.load()
    return _start_serving_stream(
        requests,
        lookups,
        lambda resolved: advice.answers(resolved, model, clocks),
        output,
        every,
    )


def answer_stream_from_store(
    requests: DataFrame,
    lookups: Lookups,
    store: ModelStore,
    output: str,
    every: str | None = None,
    clocks: ClockConfig = ClockConfig(),
) -> StreamingQuery:
    """Like ``answer_stream``, but each batch uses the current serving model and records its name."""
    load_model = lru_cache(maxsize=1)(lambda name: store.load(name).load())
    load_model(store.serving_name())

    def build_answers(resolved: DataFrame) -> DataFrame:
        name = store.serving_name()
        return advice.answers(resolved, load_model(name), clocks).withColumn(
            "model_name", lit(name)
        )

    return _start_serving_stream(requests, lookups, build_answers, output, every)


def advice_stream(
    requests: DataFrame,
    lookups: Lookups,
    model: Forest,
    output: str,
    every: str | None = None,
    clocks: ClockConfig = ClockConfig(),
) -> StreamingQuery:
    """Append advice to ``output/advice`` and unresolved requests to ``output/unresolved``."""
    spark = requests.sparkSession
    advice_table = batches.request_dedup_table(spark, f"{output}/advice")
    unresolved_table = batches.request_dedup_table(spark, f"{output}/unresolved")
    get_lookups = lookups.for_each_batch()
    model.load()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_requests = unresolved_table.unseen(advice_table.unseen(batch))
        resolved = resolution.resolve_and_materialize(new_requests, get_lookups())
        run_concurrently(
            spark,
            [
                lambda: advice_table.append(
                    advice.advice(resolved, model, clocks), batch_id
                ),
                lambda: unresolved_table.append(
                    resolution.get_unresolved_requests(resolved), batch_id
                ),
            ],
        )

    return batches.start(requests.drop("logged_at"), process_batch, output, every)
