"""Tests comparing node-table scoring with a row-by-row reference tree traversal."""

import math
import random
from statistics import fmean

import pytest
from pyspark.sql.functions import lit

from cabclock.models.forest import Forest
from cabclock.models.insight import permutation_importance, with_permuted_columns
from cabclock.schemas import FEATURES, LABEL
from tests.helpers import assert_rows_equal, create_df, get_query_plan
from tests.odd_tables import generate_incomplete_tree

HOUR_FEATURE_INDEX = FEATURES.index("hour_of_day")

_rng = random.Random(7)
TREES = [
    {node["node_no"]: node for node in generate_incomplete_tree(_rng)} for _ in range(6)
]
POINTS = [
    [
        centre + _rng.choice((-1.0, 0.0, 1.0))
        for centre in (
            -73.9834,
            40.7512,
            -73.98,
            40.75,
            5,
            _rng.randint(1, 22),
            4.2,
            3,
            0,
            1.5,
        )
    ]
    for _ in range(300)
]


def reference_predict(point, trees=TREES, max_depth=math.inf) -> float:
    leaf_values = []
    for tree in trees:
        node = tree[1]
        while None not in (node["feature_idx"], node["threshold"]):
            child_no = 2 * node["node_no"] + (
                point[node["feature_idx"]] > node["threshold"]
            )
            if child_no not in tree or child_no.bit_length() - 1 > max_depth:
                break
            node = tree[child_no]
        leaf_values.append(node["node_value"])
    return fmean(leaf_values)


def replace_feature(point, feature_idx: int, value: float) -> list[float]:
    return [*point[:feature_idx], value, *point[feature_idx + 1 :]]


@pytest.fixture(scope="module")
def nodes(spark):
    rows = (
        node | {"tree_no": n} for n, tree in enumerate(TREES) for node in tree.values()
    )
    return create_df(spark, "forest_nodes", rows)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(
        [(n, *p) for n, p in enumerate(POINTS)], ["trip_id", *FEATURES]
    )


@pytest.mark.parametrize("node_limit", [130, 10_000], ids=["in parts", "at once"])
def test_predictions_match_reference(nodes, rows, node_limit):
    forest = Forest(nodes, node_limit=node_limit)
    scored_df = forest.predict_every_hour(forest.predict(rows), "by_hour")
    assert_rows_equal(
        scored_df.select("trip_id", "prediction", "by_hour"),
        [
            (
                n,
                reference_predict(point),
                [
                    reference_predict(replace_feature(point, HOUR_FEATURE_INDEX, hour))
                    for hour in range(24)
                ],
            )
            for n, point in enumerate(POINTS)
        ],
    )


def test_scoring_does_not_shuffle(nodes, rows):
    assert "Exchange" not in get_query_plan(Forest(nodes).predict(rows))


def test_variant_with_missing_feature_predicts_null(nodes, rows):
    variants = [
        {"hour_of_day": lit(hour).cast("double")} for hour in (27, None, math.nan)
    ]
    scored_df = Forest(nodes).predict_variants(rows, variants, "variants")
    expected = [
        (n, [reference_predict(replace_feature(p, HOUR_FEATURE_INDEX, 27)), None, None])
        for n, p in enumerate(POINTS)
    ]
    assert_rows_equal(scored_df.select("trip_id", "variants"), expected)


def test_pruning_limits_tree_count_and_depth(nodes, rows):
    settings = [(1, 0), (2, 3), (6, 2), (6, 15)]
    scored_df = Forest(nodes).predict_pruned(rows, settings, "pruned")
    assert_rows_equal(
        scored_df.select("trip_id", "pruned"),
        [
            (n, [reference_predict(p, TREES[:k], depth) for k, depth in settings])
            for n, p in enumerate(POINTS)
        ],
    )


def test_loading_unknown_model_raises(nodes):
    with pytest.raises(ValueError, match="no trees"):
        Forest.named(nodes, "misspelt").load()


def test_permuted_column_is_random_permutation(spark):
    trips_df = spark.range(5000).selectExpr("id AS trip_id", "id AS value")
    pairs = (
        with_permuted_columns(trips_df, ["value"])
        .select("value", "shuffled.value")
        .collect()
    )
    assert sorted(permuted for _, permuted in pairs) == list(range(5000))
    assert fmean(
        abs(original - permuted) for original, permuted in pairs
    ) == pytest.approx(5000 / 3, rel=0.05)


def test_permutation_importance_approximates_all_pairs_rmse(spark, nodes):
    labels = [reference_predict(point) + 0.1 for point in POINTS]
    trips_df = spark.createDataFrame(
        [(n, *point, labels[n]) for n, point in enumerate(POINTS)],
        ["trip_id", *FEATURES, LABEL],
    )
    report = permutation_importance(trips_df, Forest(nodes)).collect()
    assert [row.feature for row in report] == list(FEATURES)
    for feature_idx, row in enumerate(report):
        feature_values = [point[feature_idx] for point in POINTS]
        squared_errors = (
            feature_values.count(value)
            * (label - reference_predict(replace_feature(point, feature_idx, value)))
            ** 2
            for point, label in zip(POINTS, labels)
            for value in set(feature_values)
        )
        all_pairs_rmse = math.sqrt(sum(squared_errors)) / len(POINTS)
        assert row.shuffled_rmse == pytest.approx(
            all_pairs_rmse, rel=4 / math.sqrt(len(POINTS))
        )
        assert (row.trips, row.base_rmse) == (len(POINTS), pytest.approx(0.1))
    assert_rows_equal(
        permutation_importance(trips_df.repartition(3), Forest(nodes)), report
    )
