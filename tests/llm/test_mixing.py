import random
from collections import Counter

import pytest

from cabclock.llm.mixing import MixConfig, cyclic_weights, mix_sources, plan_mix
from tests.helpers import assert_rows_equal
from tests.llm.corpora import create_documents_df, with_clashing_columns, split_words

SOURCES = ["B", "a", "a10", "a2", "é", "😀", None]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(9)
    sources = rng.choices(SOURCES, [12, 5, 1, 3, 4, 2, 3], k=900)
    random_rows = [
        (n, "w " * rng.choice([1, 3, 10, 40]), source)
        for n, source in enumerate(sources)
    ]
    edge_case_rows = [(None, None, "a"), (None, "x y", None), (0, " ", "B")]
    return random_rows + edge_case_rows + [(5, "a b c", "B")] * 300


def reference_source_targets(sizes: dict, weights: dict, budget: float) -> dict:
    targets = {}
    while True:
        remaining = [source for source in weights if source not in targets]
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = {
            source: 2.0 * sizes[source]
            for source in remaining
            if scale * weights[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | {source: scale * weights[source] for source in remaining}
        targets |= capped


@pytest.mark.parametrize("fan_in", [64, 4])
def test_sources_meet_redistributed_targets_within_half_a_document(spark, rows, fan_in):
    docs = create_documents_df(spark, rows)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = reference_source_targets(
        sizes, dict(zip(SOURCES, [3, 1, 2] * 3)), 1.5 * sizes.total()
    )
    assert (
        0
        < sum(targets[source] == 2 * sizes[source] for source in SOURCES)
        < len(SOURCES)
    )

    plan = plan_mix(
        docs, cyclic_weights(docs, (3, 1, 2)), MixConfig(fan_in=fan_in)
    ).collect()
    assert len(plan) == len(rows)
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        [source_stats] = {(row.source_size, row.target) for row in source_rows}
        assert source_stats == (sizes[source], pytest.approx(target))
        assert abs(sum(row.taken for row in source_rows) - target) <= 20
        assert all(
            abs(row.copies - target / sizes[source]) < 1
            for row in source_rows
            if row.size
        )
    assert all(row.taken == row.copies * row.size <= 2 * row.size for row in plan)


def test_plan_depends_on_seed_but_not_partitioning(spark, rows):
    docs = create_documents_df(spark, rows)
    weights_df = cyclic_weights(docs, (3, 1, 2))
    baseline = plan_mix(docs, weights_df).collect()
    assert_rows_equal(plan_mix(docs.repartition(11), weights_df), baseline)
    assert Counter(plan_mix(docs, weights_df, MixConfig(seed=1)).collect()) != Counter(
        baseline
    )


def test_sampling_rate_is_independent_of_document_length(spark):
    docs = create_documents_df(
        spark, [(n, "w " * (1, 7, 50)[n % 3]) for n in range(12_000)]
    )
    plan_df = plan_mix(docs, cyclic_weights(docs, [1]), MixConfig(share=0.3))
    sampling_rates = [row[1] for row in plan_df.groupBy("size").avg("copies").collect()]
    assert sampling_rates == pytest.approx([0.3] * 3, abs=0.025)


def test_mix_replicates_whole_rows_according_to_plan(spark, rows):
    docs = with_clashing_columns(create_documents_df(spark, rows))
    weight_rows = [
        ("B", 1.0),
        ("B", 1.0),
        (None, 1.0),
        ("a", 0.0),
        ("é", None),
        ("absent", 5.0),
    ]
    weights_df = spark.createDataFrame(weight_rows, ["source", "weight"])
    config = MixConfig(share=0.8)
    mixed_df = mix_sources(docs, weights_df, config)
    planned_counts = Counter()
    for row in plan_mix(docs, weights_df, config).collect():
        planned_counts[row.doc_id, row.source] += row.copies
    sampled_rows = mixed_df.collect()
    assert mixed_df.dtypes == docs.dtypes and set(sampled_rows) <= set(docs.collect())
    assert Counter((row.doc_id, row.source) for row in sampled_rows) == +planned_counts
    assert {row.source for row in sampled_rows} == {"B", None}


def test_empty_input_and_blank_texts(spark, no_docs):
    assert plan_mix(no_docs, cyclic_weights(no_docs, [1])).collect() == []
    blank_docs = create_documents_df(spark, [(1, None), (2, "")])
    plan_df = plan_mix(blank_docs, cyclic_weights(blank_docs, [1]))
    assert_rows_equal(plan_df, [(doc_id, 0, 0, 0.0, 0, 0, "web") for doc_id in (1, 2)])
