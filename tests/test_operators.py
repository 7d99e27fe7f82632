"""Compare the generic operators with brute-force results, using small partitions so groups span several."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    last,
    lit,
    rand,
    spark_partition_id,
)

from fleetsnap.operators import itemsets, ordered
from fleetsnap.operators.bitmaps import count_set_bits, merge_bitmaps, to_bitmaps
from fleetsnap.operators.graphs import connected_components, find_tree_roots
from fleetsnap.operators.itemsets import frequent_itemsets
from fleetsnap.operators.keyed import skew_safe_join
from fleetsnap.operators.ordered import as_of, with_previous_value, with_running_sums
from fleetsnap.operators.similarity import find_similar_pairs
from fleetsnap.workspace import checkpoint, settings
from tests.support import get_query_plan, collect_sorted_rows


@pytest.fixture(autouse=True)
def many_partitions(spark):
    no_coalesce_conf = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, no_coalesce_conf):
        yield


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def series(spark, rng):
    """Return rows with a hot key, a null key and rare keys, and runs of null values longer than a partition."""
    keys = ["hot"] * 6 + [None, None, "a", "z"]
    rows = [
        (rng.choice(keys), n, rng.randrange(9) if n % 300 < 20 else None)
        for n in range(900)
    ]
    return spark.createDataFrame(rows, "key string, n int, value int")


def test_running_sums_match_window_function(series):
    addend = coalesce("value", lit(1))
    expected_df = series.withColumn(
        "total", F.sum(addend).over(Window.partitionBy("key").orderBy("n"))
    )
    assert collect_sorted_rows(
        with_running_sums(series, ["key"], ["n"], total=addend)
    ) == collect_sorted_rows(expected_df)


def test_previous_value_matches_window_function(series):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("n")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = series.withColumn(
        "previous", last("value", ignorenulls=True).over(preceding_window)
    )
    assert collect_sorted_rows(
        with_previous_value(series, ["key"], ["n"], "value", "previous")
    ) == collect_sorted_rows(expected_df)


def test_running_sums_distribute_hot_key_across_partitions(spark):
    totals_df = with_running_sums(
        spark.range(6000).withColumn("key", lit("hot")), ["key"], ["id"], total=lit(1)
    )
    assert (
        max(
            n
            for _, n in collect_sorted_rows(
                totals_df.groupBy(spark_partition_id()).count()
            )
        )
        < 3000
    )


@pytest.mark.parametrize("inclusive", [True, False])
def test_as_of_finds_latest_preceding_event(spark, rng, inclusive):
    events = [(rng.choice("aab"), rng.randrange(30), event) for event in range(60)]
    probes = [
        (rng.choice("aabc"), rng.randrange(-2, 33), probe) for probe in range(200)
    ]
    result_df = as_of(
        spark.createDataFrame(probes, "key string, at int, probe int"),
        spark.createDataFrame(events, "key string, at int, event int"),
        "key",
        "at",
        "event",
        inclusive=inclusive,
    )
    assert collect_sorted_rows(result_df, "probe", "event") == [
        (
            probe,
            max(
                (e for e in events if e[0] == key and e[1] < probe_ts + inclusive),
                default=[None],
            )[-1],
        )
        for key, probe_ts, probe in probes
    ]


def test_skew_safe_join_splits_hot_key_between_aggregations_on_join_key(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).select(
        greatest("id", lit(30_000)).alias("key"), rand(1).alias("value")
    )
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, low_threshold_conf):
        joined_df = skew_safe_join(skewed_df, skewed_df.groupBy("key").count(), "key")
        ratios_df = joined_df.groupBy("key").agg(F.max(col("value") / col("count")))
        assert len(ratios_df.collect()) == 30_000
    assert "skew=true" in get_query_plan(ratios_df)


def test_bitmaps_count_distinct_numbers_across_batches(spark):
    numbers = [-(2**40), -65, -64, -1, 0, 63, 64, 127, 2**40]
    batch_values = (numbers * 2, numbers[3:])
    batches = [
        spark.createDataFrame([("k", n) for n in values], "key string, n long")
        for values in batch_values
    ]
    first_df, second_df = (
        to_bitmaps(batch_df, ["key"], "n", every=lit(True), negative=col("n") < 0)
        for batch_df in batches
    )
    assert collect_sorted_rows(
        count_set_bits(merge_bitmaps(first_df.union(second_df), ["key"]), ["key"])
    ) == [("k", 9, 4)]


def test_connected_components_of_long_chain_star_and_cycle(spark, rng):
    chain = [(f"chain{n}", f"chain{n + 1}") for n in range(400)]
    star = [(f"star{n}", "star~hub") for n in range(300)]
    edges = [
        *chain,
        *star,
        ("ring1", "ring2"),
        ("ring2", "ring3"),
        ("ring3", "ring1"),
        ("self", "self"),
        ("", ""),
    ]
    rng.shuffle(edges)
    actual = collect_sorted_rows(
        connected_components(spark.createDataFrame(edges, "left string, right string"))
    )
    assert [node for node, _ in actual] == sorted(
        {node for edge in edges for node in edge}
    )
    assert all(node[:4] == component[:4] for node, component in actual)
    assert len({component for _, component in actual}) == 5


def test_finds_roots_of_deep_trees(spark):
    nodes = [(n, n - 1 if n % 70 else None) for n in range(100)]
    result_df = find_tree_roots(spark.createDataFrame(nodes, "node int, parent int"))
    assert collect_sorted_rows(result_df) == [
        (n, parent, n - n % 70, n % 70) for n, parent in nodes
    ]


def test_frequent_itemsets_match_brute_force(spark, rng):
    baskets = [
        sorted(rng.sample("abcdefghijkl", rng.randint(1, 8))) for _ in range(60)
    ] + [list("abxyz")] * 6
    rows = [(n, item) for n, items in enumerate(baskets) for item in items]
    basket_items_df = spark.createDataFrame(rows, ["basket", "item"])
    counts = Counter(
        subset
        for items in baskets
        for size in (2, 3, 4)
        for subset in combinations(items, size)
    )
    assert collect_sorted_rows(frequent_itemsets(basket_items_df, 5, 4)) == sorted(
        (list(s), n) for s, n in counts.items() if n >= 5
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_similar_pairs_match_brute_force_across_blocks(spark, rng, threshold):
    sets = [set(rng.sample("abcdefghijkl", rng.randint(3, 11))) for _ in range(120)] + [
        set("abcde")
    ] * 15
    sets_df = spark.createDataFrame(
        [(n, sorted(items)) for n, items in enumerate(sets)], ["id", "items"]
    )
    assert collect_sorted_rows(
        find_similar_pairs(sets_df, threshold, block_size=4)
    ) == [
        (m, n, len(a & b), len(a & b) / len(a | b))
        for (m, a), (n, b) in combinations(enumerate(sets), 2)
        if len(a & b) >= threshold * len(a | b)
    ]


def measure_max_partition_share(monkeypatch, module, run) -> float:
    """Return the largest partition's share of rows in the last DataFrame ``module`` checkpoints during ``run``."""
    checkpoints = []
    monkeypatch.setattr(
        module,
        "checkpoint",
        lambda df: checkpoints.append(checkpoint(df)) or checkpoints[-1],
    )
    run()
    partition_sizes = [
        row["count"]
        for row in checkpoints[-1].groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_as_of_distributes_probes_with_same_key_and_timestamp_across_partitions(
    spark, monkeypatch
):
    probes_df = spark.range(3000).selectExpr("id", "'popular' AS key", "5 AS at")
    events_df = spark.range(9).selectExpr(
        "'popular' AS key", "int(id) AS at", "id AS event"
    )

    def run():
        assert set(
            collect_sorted_rows(
                as_of(probes_df, events_df, "key", "at", "event", inclusive=False),
                "event",
            )
        ) == {(4,)}

    assert measure_max_partition_share(monkeypatch, ordered, run) < 0.2


def test_itemset_expansion_of_identical_baskets_is_distributed_across_partitions(
    spark, monkeypatch
):
    basket_items_df = spark.range(20 * 50).selectExpr(
        "id DIV 50 AS basket", "string(id % 50) AS item"
    )

    def run():
        assert (
            frequent_itemsets(basket_items_df, 20, 4)
            .filter("size(items) = 4 AND n_baskets = 20")
            .count()
            == 230_300
        )

    assert measure_max_partition_share(monkeypatch, itemsets, run) < 0.2
