"""Tests that skew-handling operators return the same rows when lost shuffle output is recomputed."""

import time

from pyspark.sql.functions import count, median

from cabclock.operators.joins import lookup_join
from cabclock.operators.quantiles import exact_quantiles
from tests.faults import losing_shuffle_output
from tests.helpers import assert_rows_equal, get_query_plan


def _create_skewed_df(spark):
    return spark.range(6000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 50) AS key", "sin(id) AS x"
    )


def test_shuffle_output_loss_triggers_recomputation(spark):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows_with_delay(batches):
        for batch in batches:
            time.sleep(batch["id"][0].as_py())
            rows_scanned.add(len(batch))
            yield batch

    df = spark.range(2, numPartitions=2).mapInArrow(count_rows_with_delay, "id bigint")
    with losing_shuffle_output(spark):
        assert_rows_equal(df.distinct(), [(0,), (1,)])
    assert rows_scanned.value > 2


def test_salted_join_does_not_drop_or_duplicate_rows_after_shuffle_loss(
    spark, nothing_is_small
):
    df = _create_skewed_df(spark)
    lookup_df = spark.range(40).selectExpr("id AS key", "-id AS found")
    with losing_shuffle_output(spark) as lost_outputs:
        joined_df = lookup_join(df, lookup_df, ["key"], "id")
        recovered_rows = joined_df.collect()
    assert lost_outputs and "_salt" in get_query_plan(joined_df)
    assert_rows_equal(recovered_rows, df.join(lookup_df, "key", "left"))


def test_skewed_group_quantiles_are_exact_after_shuffle_loss(spark):
    df = _create_skewed_df(spark)
    with losing_shuffle_output(spark) as lost_outputs:
        recovered_rows = exact_quantiles(
            df, ["key"], "x", {"median": 0.5}, group_limit=500
        ).collect()
    assert lost_outputs
    assert_rows_equal(recovered_rows, df.groupBy("key").agg(count("*"), median("x")))
