"""Validate the generic operators against brute-force results on random data with a hot key."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderloom.operators.baskets import Baskets
from orderloom.operators.components import connected_components
from orderloom.operators.ordered import OrderedRows, as_of_join
from orderloom.operators.pagerank import basket_pagerank
from orderloom.operators.quantiles import exact_medians
from tests.support import assert_same_rows, frame


def skewed_rows(num_rows: int, seed: int) -> list[tuple]:
    """Generate (key, position, value) rows. About half share one key and most values are null."""
    rng = random.Random(seed)
    return [
        (
            rng.choice([7, rng.randrange(20)]),
            position,
            rng.randrange(9) if rng.random() < 0.1 else None,
        )
        for position in rng.sample(range(num_rows * 2), num_rows)
    ]


@pytest.mark.parametrize("group", [["key"], []])
def test_ordered_scans_match_window_functions(spark, many_partitions, group):
    df = frame(spark, "key int, place int, value int", skewed_rows(150, seed=1))
    value = F.col("value")
    window = Window.partitionBy(*group).orderBy("place")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = df.select(
        "place",
        F.zeroifnull(F.sum(value).over(preceding_window)),
        F.last(value, ignorenulls=True).over(preceding_window),
        F.first(value, ignorenulls=True).over(
            window.rowsBetween(1, Window.unboundedFollowing)
        ),
    )
    ordered = OrderedRows.of(df, group, ["place"])
    scanned = ordered.sum_before(a=value).last_before(b=value).first_after(c=value)
    assert_same_rows(scanned.rows.select("place", "a", "b", "c"), expected)


def test_as_of_join_matches_version_effective_at_event_time(spark, many_partitions):
    events = [(key, position) for key, position, _ in skewed_rows(200, seed=2)]
    versions = [(key, position * 5) for key, position, _ in skewed_rows(40, seed=3)]
    versions = sorted({*versions, events[0]}) + [(3, None)]

    def find_effective_version(key: int, event_time: int) -> tuple | None:
        starts = [
            (start,)
            for version_key, start in versions
            if version_key == key and (start or 0) <= event_time
        ]
        return max(
            starts,
            key=lambda version: (version[0] is not None, version[0]),
            default=None,
        )

    joined_df = as_of_join(
        frame(spark, "key int, time int", events),
        frame(spark, "key int, start int", versions),
        *("key", "time", "start", "version"),
    )
    assert_same_rows(
        joined_df, [(*event, find_effective_version(*event)) for event in events]
    )


def test_medians_are_exact(spark, many_partitions):
    rows = skewed_rows(900, seed=4)
    values_by_key = defaultdict(list)
    for key, _, value in rows:
        values_by_key[key] += [] if value is None else [value]
    expected = [
        (key, len(values), statistics.median(values))
        for key, values in values_by_key.items()
        if values
    ]
    assert_same_rows(
        exact_medians(
            frame(spark, "key int, place int, value int", rows), ["key"], "value"
        ),
        expected,
    )


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    nodes = random.Random(5).sample(range(1000), 700)
    chain = nodes[:400]
    star = nodes[400:690]
    cycle = nodes[690:699]
    edges = [*zip(chain, chain[1:]), *((max(star), node) for node in star)]
    edges += [*zip(cycle, cycle[1:] + cycle[:1]), (nodes[699], nodes[699])]
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(frame(spark, "a int, b int", edges)), expected
    )


@pytest.fixture(scope="module")
def contents() -> list[set[int]]:
    """Many small baskets and a few large overlapping ones. Some items occur only in large ones."""
    rng = random.Random(6)
    small_baskets = [
        set(rng.choices(range(14), k=rng.randint(1, 5))) for _ in range(110)
    ]
    large_baskets = [set(rng.sample(range(26), size)) for size in (25, 18, 17, 12)]
    return [*small_baskets, *large_baskets, {90}, {91, 92}]


@pytest.fixture(
    scope="module",
    params=[(64, 256), (6, 4), (1, 2)],
    ids=["plain", "wide", "nearly-all-wide"],
)
def baskets(request, spark, contents) -> Baskets:
    rows = [
        (basket_id, item) for basket_id, items in enumerate(contents) for item in items
    ]
    return Baskets.of(
        frame(spark, "number int, thing int", rows * 2),
        "number",
        "thing",
        *request.param,
    )


def test_frequent_itemsets_are_exact(baskets, contents):
    support_counts = Counter(
        itemset
        for items in contents
        for size in (1, 2, 3, 4)
        for itemset in combinations(sorted(items), size)
    )
    expected = [
        (list(itemset), count)
        for itemset, count in support_counts.items()
        if count >= 3
    ]
    assert_same_rows(baskets.frequent_sets(min_baskets=3, max_size=4), expected)


def test_neighbour_counts_are_exact(baskets, contents):
    pairs = {pair for items in contents for pair in permutations(items, 2)}
    assert_same_rows(
        baskets.neighbour_counts(), Counter(item for item, _ in pairs).items()
    )


def test_pagerank_matches_power_iteration_over_explicit_edges(spark, contents):
    weights = Counter(pair for items in contents for pair in permutations(items, 2))
    weighted_degrees = Counter(item for item, _ in weights.elements())
    scores = dict.fromkeys(weighted_degrees, 1 / len(weighted_degrees))
    for _ in range(6):
        contributions = Counter()
        for (item, neighbour), weight in weights.items():
            contributions[item] += (
                scores[neighbour] * weight / weighted_degrees[neighbour]
            )
        scores = {
            item: 0.15 / len(weighted_degrees) + 0.85 * contributions[item]
            for item in weighted_degrees
        }
    rows = [
        (basket_id, item) for basket_id, items in enumerate(contents) for item in items
    ]
    ranked_df = basket_pagerank(
        Baskets.of(frame(spark, "a int, b int", rows), "a", "b"), iterations=6
    )
    assert_same_rows(
        ranked_df,
        [(item, weighted_degrees[item], scores[item]) for item in weighted_degrees],
    )


def test_full_catalogue_basket_skips_pair_generation(spark):
    catalogue_size = 200_000
    full_basket_df = spark.range(catalogue_size).select(
        F.lit(0).alias("basket"), F.col("id").alias("item")
    )
    baskets = Baskets.of(
        full_basket_df.union(frame(spark, "basket int, item long", [(1, 5), (1, 6)])),
        "basket",
        "item",
    )
    assert_same_rows(
        baskets.frequent_sets(2, max_size=2), [([5], 2), ([6], 2), ([5, 6], 2)]
    )
    degree_counts_df = baskets.neighbour_counts().groupBy("neighbours").count()
    assert_same_rows(degree_counts_df, [(catalogue_size - 1, catalogue_size)])


def test_many_large_baskets_generate_no_pairs(spark, monkeypatch):
    pair_counts, original_pairs = [], Baskets._pairs

    def spy_on_pairs(baskets, *args, **kwargs):
        pairs_df = original_pairs(baskets, *args, **kwargs)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(Baskets, "_pairs", spy_on_pairs)
    df = spark.range(200 * 500).selectExpr("id div 500 as basket", "id as item")
    baskets = Baskets.of(df, "basket", "item")
    assert baskets.frequent_sets(2, max_size=2).isEmpty()
    assert_same_rows(
        baskets.neighbour_counts().groupBy("neighbours").count(), [(499, 100_000)]
    )
    assert pair_counts == [0, 0, 0]
