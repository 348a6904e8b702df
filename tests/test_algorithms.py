"""Test the distributed algorithms against plain Python on skewed data with one hot key."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from orderloom.algorithms import bloom, itemsets, skew
from orderloom.algorithms.components import connected_components
from orderloom.algorithms.percentiles import describe
from orderloom.algorithms.quiet_periods import throttle_rows
from orderloom.algorithms.running import (
    preceding_agg,
    group_agg,
    add_running_aggregates,
)
from orderloom.session import checkpoint_and_count
from tests.support.arithmetic import percentile
from tests.support.compare import assert_same_rows
from tests.support.rows import NOW

pytestmark = pytest.mark.usefixtures("as_if_huge")


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture
def readings(chance):
    """Return (key, time, value) rows sorted by time, with about 90% of them on key 0."""
    values = [None, *range(-9, 99)]
    return [
        (chance.randrange(40) * (chance.random() < 0.1), time, chance.choice(values))
        for time in range(1500)
    ]


def create_readings_df(spark, readings):
    return spark.createDataFrame(readings[::-1], "key int, time int, value int")


def largest_task_share(df):
    sizes = Counter(
        partition for partition, *_ in df.select(spark_partition_id(), "*").collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("slices", [None, "time div 100"])
def test_running_aggregates_are_exact_and_distributed_across_partitions(
    spark, readings, slices
):
    result_df = add_running_aggregates(
        create_readings_df(spark, readings),
        ["key"],
        ["time"],
        expr(slices) if slices else None,
        total=preceding_agg(F.sum, "value"),
        lowest=preceding_agg(F.min, "value"),
        highest=group_agg(F.max, "value"),
    )
    expected = []
    for key, time, value in readings:
        group = [(t, v) for k, t, v in readings if k == key and v is not None]
        preceding = [v for t, v in group if t < time]
        running_aggs = (sum(preceding), min(preceding)) if preceding else (None, None)
        expected.append(
            (key, time, value, *running_aggs, max((v for _, v in group), default=None))
        )
    assert_same_rows(result_df, expected)
    assert largest_task_share(result_df) < 0.6


def test_percentiles_are_exact(spark, readings):
    result_df = describe(
        create_readings_df(spark, readings),
        ["key"],
        "value",
        {"median": 0.5, "tail": 0.95},
    )
    groups = {}
    for key, _, value in readings:
        groups.setdefault(key, []).extend([] if value is None else [value])
    expected = [
        (
            key,
            len(values),
            *(percentile(values, q) if values else None for q in (0.5, 0.95)),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(result_df.select("key", "size", "median", "tail"), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, readings, how):
    fact_df = create_readings_df(
        spark, readings + [(None, time, 0) for time in range(200)]
    )
    dimension_rows = [
        (0, "hot"),
        (0, "again"),
        (3, "cold"),
        (None, "nameless"),
        (99, "unused"),
    ]
    dimension_df = spark.createDataFrame(dimension_rows, "key int, name string")
    salted_df = skew.salted_join(fact_df, dimension_df, ["key"], how)
    assert_same_rows(salted_df, fact_df.join(dimension_df, "key", how))


def test_join_falls_back_to_salting_when_too_large_to_broadcast(spark, readings):
    joined_df = skew.broadcast_or_salted_join(
        create_readings_df(spark, readings), spark.range(40).toDF("key"), ["key"]
    )
    assert joined_df.count() == len(readings)
    assert largest_task_share(joined_df) < 0.5


def test_skew_sample_size_is_bounded(spark):
    limit = skew.MAX_SLICES * skew.SAMPLES_PER_SLICE
    assert skew.sample_rows(spark.range(20_000_000)).count() < 1.05 * limit


def test_connected_components_handles_long_chains_and_large_stars(spark, chance):
    nodes = chance.sample(range(1000), 400)
    chain = nodes[:60]
    star = nodes[60:398]
    pair = nodes[398:]
    edges = [*pairwise(chain), *((star[0], leaf) for leaf in star[1:]), pair]
    edges_df = spark.createDataFrame(
        [sorted(edge) for edge in edges], "low int, high int"
    )
    expected = [
        (node, min(component))
        for component in (chain, star, pair)
        for node in component
    ]
    assert_same_rows(connected_components(edges_df), expected)


def make_random_baskets(spark, chance, sizes, num_products):
    rows = [
        (sorted(chance.sample(range(num_products), n)), chance.choice([1, 1, 1, 2]))
        for n in sizes
    ]
    return rows, spark.createDataFrame(rows, "items array<bigint>, weight bigint")


def count_frequent_itemsets(baskets, size):
    subsets = (
        subset
        for items, weight in baskets
        for subset in [*combinations(items, size)] * weight
    )
    return {subset: count for subset, count in Counter(subsets).items() if count >= 3}


def test_frequent_pair_counts_are_exact_for_large_baskets(spark, chance):
    rows, baskets_df = make_random_baskets(
        spark, chance, [2, 3, 4] * 20 + [9, 17, 25, 30, 40, 55], 60
    )
    expected = [
        (*pair, count) for pair, count in count_frequent_itemsets(rows, 2).items()
    ]
    assert_same_rows(itemsets.frequent_pairs(baskets_df, 3, tile=8), expected)


def test_frequent_itemset_counts_are_exact(spark, chance):
    rows, baskets_df = make_random_baskets(spark, chance, [2, 3, 5, 8] * 12, 18)
    for size, itemsets_df in zip(
        (2, 3, 4), itemsets.frequent_itemsets(baskets_df, 3, 4), strict=True
    ):
        assert_same_rows(
            itemsets_df,
            [
                ([*subset], n)
                for subset, n in count_frequent_itemsets(rows, size).items()
            ],
        )


@pytest.mark.parametrize("rows_per_span", [2, 64])
def test_only_emitted_rows_start_a_throttle_period(spark, chance, rows_per_span):
    period = timedelta(minutes=100)
    expiry_by_key = {"hot": NOW + timedelta(minutes=30)}
    keys = ["hot"] * 300 + ["cold"] * 8 + ["single"]
    times = sorted(NOW + timedelta(minutes=chance.randrange(500)) for _ in keys)
    rows = [
        (key, (times[n], n)) for n, key in enumerate(chance.sample(keys, len(keys)))
    ]
    result_df = throttle_rows(
        spark.createDataFrame(rows, "key string, place struct<at:timestamp,n:int>"),
        "key",
        spark.createDataFrame(
            [*expiry_by_key.items()], "key string, expires_at timestamp"
        ),
        period,
        rows_per_span,
    )
    expected = []
    for key, (time, row_number) in rows:
        if time >= expiry_by_key.get(key, time):
            expiry_by_key[key] = time + period
            expected.append((key, row_number))
    assert_same_rows(result_df.select("key", "place.n"), expected)


def test_checkpoint_and_count_returns_row_count(spark):
    counts_df = spark.range(1000).groupBy(col("id") % 70).count()
    checkpointed_df, row_count = checkpoint_and_count(counts_df)
    assert checkpointed_df.count() == row_count == 70
    assert checkpoint_and_count(counts_df, col("count"))[1] == 1000
    assert checkpoint_and_count(counts_df.filter("count > 99").distinct())[1] == 0


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).selectExpr("string(id) as key", "id < 20000 as held")
    word_count = bloom.required_word_count(20_000)
    bloom_filter = bloom.build_filter(keys_df.filter("held"), "key", word_count)
    positives_df = bloom.probe_filter(
        keys_df, "key", bloom_filter, word_count, "maybe"
    ).filter("maybe")
    counts = dict(positives_df.groupBy("held").count().collect())
    assert counts[True] == 20_000
    assert counts[False] < 200
