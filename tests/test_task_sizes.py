"""Check that the partition count scales with data volume so that task size stays bounded."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, spark_partition_id

from doublebill import operators as ops
from doublebill import plans, scratch
from doublebill.operators import patterns
from doublebill.sources.tables import create_small_dataframe
from tests.support import (
    assert_rows_equal,
    validate_physical_plan,
    count_itemsets,
    generate_random_baskets,
    build_ratings,
    make_watches_df,
    write_tables,
)

BASKETS = {
    user_id: sorted(movie_ids)
    for user_id, movie_ids in generate_random_baskets(
        seed=5, users=80, films=10, longest=5
    ).items()
}


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(tmp_path, ratings=build_ratings(BASKETS))


@pytest.fixture
def assert_widened(spark, monkeypatch, written_plans):
    """Lower ROWS_PER_TASK and return a function asserting that a repartition exceeds the unchanged session default."""
    default_partitions = scratch.default_partition_count(spark)
    monkeypatch.setattr(
        scratch,
        "ROWS_PER_TASK",
        max(sum(map(len, BASKETS.values())) // (2 * default_partitions), 1),
    )

    def assert_partitions_increased(result_df):
        partition_counts = re.findall(
            r"hashpartitioning\(.*, (\d+)\), REP",
            "\n".join([*written_plans, validate_physical_plan(result_df)]),
        )
        assert (
            max(map(int, partition_counts))
            > default_partitions
            == scratch.default_partition_count(spark)
        )

    return assert_partitions_increased


@pytest.fixture
def narrowest_shuffles(spark, monkeypatch):
    """Lower ROWS_PER_TASK and record the minimum partition count per shuffle key across write and count actions."""
    default_partitions = scratch.default_partition_count(spark)
    min_partitions_by_key = {}
    monkeypatch.setattr(
        scratch,
        "ROWS_PER_TASK",
        max(sum(map(len, BASKETS.values())) // (2 * default_partitions), 1),
    )

    def record_shuffles(action):
        def wrapper(df, *args):
            plan = re.sub(
                r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString()
            )
            for key, num_partitions in re.findall(
                r"hashpartitioning\((.*), (\d+)\)", plan
            ):
                min_partitions_by_key[key] = min(
                    int(num_partitions),
                    min_partitions_by_key.get(key, int(num_partitions)),
                )
            return action(df, *args)

        return wrapper

    for target, name in ((scratch, "_write"), (type(spark.range(0)), "count")):
        monkeypatch.setattr(target, name, record_shuffles(getattr(target, name)))
    return min_partitions_by_key


def compute_frequent_itemsets(*sizes):
    return [
        (",".join(map(str, itemset)), len(itemset), n)
        for itemset, n in count_itemsets(BASKETS, *sizes).items()
        if n >= 3
    ]


def test_small_input_uses_default_partition_count(spark):
    repartitioned_df = scratch.spread(
        ops.baskets(make_watches_df(spark, BASKETS)), "user_id", load=1
    )
    assert repartitioned_df.rdd.getNumPartitions() == scratch.default_partition_count(
        spark
    )


def test_viewing_sequences_scale_partitions(spark, data_dir, assert_widened):
    sequences_df = plans.viewing_sequences(spark, data_dir, min_support=3)
    assert_rows_equal(sequences_df, compute_frequent_itemsets(2, 3, 4, 5))
    assert_widened(sequences_df)


def test_top_companions_scale_partitions_for_large_catalog(spark, assert_widened):
    companions_df = ops.top_companions(
        make_watches_df(
            spark, {user_id: [2 * user_id, 2 * user_id + 1] for user_id in range(80)}
        ),
        3,
    )
    assert_rows_equal(
        companions_df, [(movie_id, movie_id ^ 1, 1, 1) for movie_id in range(160)]
    )
    assert_widened(companions_df)


def test_frequent_itemsets_scale_partitions(spark, data_dir, assert_widened):
    itemsets_df = plans.frequent_itemsets(spark, data_dir, min_support=3)
    assert_rows_equal(itemsets_df, compute_frequent_itemsets(1, 2, 3, 4, 5))
    assert_widened(itemsets_df)


def test_frequent_itemsets_scale_watch_user_and_basket_shuffles(
    spark, data_dir, narrowest_shuffles
):
    assert_rows_equal(
        plans.frequent_itemsets(spark, data_dir, min_support=3),
        compute_frequent_itemsets(1, 2, 3, 4, 5),
    )
    partition_counts = [
        count
        for key, count in narrowest_shuffles.items()
        if "user_id" in key or "rest" in key
    ]
    assert len(partition_counts) == 3
    assert min(partition_counts) > scratch.default_partition_count(spark)


def test_equal_weight_patterns_get_one_partition_each(spark, monkeypatch):
    original_collapse = patterns._collapse
    num_partitions = scratch.default_partition_count(spark)
    patterns_per_partition = []

    def record_and_collapse(projection_df, *keys):
        by_partition = projection_df.filter(F.size("pattern") > 0).groupBy(
            spark_partition_id()
        )
        patterns_per_partition.extend(
            n for _, n in by_partition.agg(count_distinct("pattern")).collect()
        )
        return original_collapse(projection_df, *keys)

    monkeypatch.setattr(patterns, "_collapse", record_and_collapse)
    watches_df = make_watches_df(
        spark,
        {user_id: [2 * user_id, 2 * user_id + 1] for user_id in range(num_partitions)},
    )
    assert ops.frequent_itemsets(watches_df, 1).count() == 3 * num_partitions
    assert patterns_per_partition == [1] * num_partitions


def test_itemset_rules_scale_partitions(spark, data_dir, assert_widened):
    rules_df = plans.itemset_rules(spark, data_dir, min_support=3, min_confidence=0)
    assert_rows_equal(
        rules_df.select("support"),
        [
            (n,)
            for _, size, n in compute_frequent_itemsets(2, 3, 4, 5)
            for _ in range(size)
        ],
    )
    assert_widened(rules_df)


def test_itemset_rules_scale_watch_user_and_basket_shuffles(
    spark, data_dir, narrowest_shuffles
):
    rules_df = plans.itemset_rules(spark, data_dir, min_support=3, min_confidence=0)
    assert_rows_equal(
        rules_df.select("support"),
        [
            (n,)
            for _, size, n in compute_frequent_itemsets(2, 3, 4, 5)
            for _ in range(size)
        ],
    )
    partition_counts = [
        count
        for key, count in narrowest_shuffles.items()
        if "user_id" in key or "rest" in key
    ]
    assert len(partition_counts) == 3
    assert min(partition_counts) > scratch.default_partition_count(spark)


def test_rule_scoring_and_comparison_scale_partitions_for_many_itemsets(
    spark, narrowest_shuffles, written_plans
):
    support_by_itemset = {
        itemset: n
        for itemset, n in count_itemsets(BASKETS, 1, 2, 3, 4, 5).items()
        if n >= 2
    }
    candidate_rules = [
        (tuple(item for item in itemset if item != consequent), consequent, n)
        for itemset, n in support_by_itemset.items()
        for consequent in itemset
    ]
    scored_rules = [
        (antecedents, consequent, n, n / support_by_itemset[antecedents])
        for antecedents, consequent, n in candidate_rules
        if antecedents
    ]
    expected = [
        (
            list(antecedents),
            consequent,
            n,
            confidence,
            all(
                c < confidence
                for lhs, rhs, _, c in scored_rules
                if rhs == consequent and {*lhs} < {*antecedents}
            ),
        )
        for antecedents, consequent, n, confidence in scored_rules
    ]
    assert {
        improves for antecedents, *_, improves in expected if len(antecedents) == 3
    } == {True, False}
    itemsets_df = create_small_dataframe(
        spark, support_by_itemset.items(), "films array<long>, support long"
    )
    assert_rows_equal(scratch.materialize(ops.itemset_rules(itemsets_df, 0)), expected)
    assert not any("BroadcastHashJoin" in plan for plan in written_plans)
    assert set(narrowest_shuffles) == {
        "films",
        "antecedents",
        "simpler, consequent",
        "antecedents, consequent",
    }
    assert min(narrowest_shuffles.values()) > scratch.default_partition_count(spark)


def test_session_pairs_scale_partitions(spark, data_dir, assert_widened):
    pairs_df = plans.sitting_pairs(spark, data_dir)
    assert_rows_equal(
        pairs_df, [(*pair, n, n) for pair, n in count_itemsets(BASKETS, 2).items()]
    )
    assert_widened(pairs_df)
