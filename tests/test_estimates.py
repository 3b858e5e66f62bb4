"""Validate sketch-based and iterative analytics against exact computations."""

from collections import Counter, defaultdict
from itertools import permutations

import pytest

from orderloom.analytics import queries
from orderloom.definitions import build_sql
from tests.support import assert_same_rows, open_duckdb


@pytest.fixture(params=["rough_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_grouped_values(
    data_dir: str, query_name: str, key_col: str, value_col: str
) -> dict[object, list]:
    query = f"SELECT {key_col}, {value_col} FROM ({build_sql(query_name)}) WHERE {value_col} IS NOT NULL"
    groups = defaultdict(list)
    for key, value in open_duckdb(data_dir).sql(query).fetchall():
        groups[key].append(value)
    return groups


def test_approx_active_customers_within_five_percent(spark, data_dir):
    buyers_by_day = read_grouped_values(
        data_dir, "dated_orders", "order_date", "customer_unique_id"
    )
    estimates = queries.approx_active_customers(spark, data_dir).collect()
    assert {row[:2] for row in estimates} == {
        (day, len(ids)) for day, ids in buyers_by_day.items()
    }
    for row in estimates:
        for window_days in (1, 7, 30):
            days = [
                day
                for day in buyers_by_day
                if 0 <= (row.report_date - day).days < window_days
            ]
            exact_count = len(set().union(*map(buyers_by_day.get, days)))
            assert row[f"active_{window_days}d"] == pytest.approx(
                exact_count, rel=0.05, abs=2
            )


def test_order_value_quantiles_within_rank_error_bound(spark, data_dir):
    values = read_grouped_values(
        data_dir, "dated_orders", "order_month", "total_order_value"
    )
    monthly_quantiles = queries.approx_order_value_quantiles(spark, data_dir).collect()
    assert {row[:2] for row in monthly_quantiles} == {
        (month, len(amounts)) for month, amounts in values.items()
    }
    for month, count, *estimates in monthly_quantiles:
        ranked = list(enumerate(sorted(values[month]), start=1))
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            rank_errors = [
                abs(rank - quantile * count)
                for rank, value in ranked
                if value == estimate
            ]
            assert min(rank_errors) <= count / 1000 + 1


def test_copurchase_rank_matches_pagerank_on_all_pairs(spark, rough_dir):
    baskets = read_grouped_values(
        rough_dir, "basket_members", "order_id", "product_id"
    ).values()
    weights = Counter(
        pair for products in baskets for pair in permutations(products, 2)
    )
    neighbour_counts = Counter(product for product, _ in weights)
    weighted_degrees = Counter(product for product, _ in weights.elements())
    scores = dict.fromkeys(weighted_degrees, 1 / len(weighted_degrees))
    for _ in range(20):
        contributions = Counter()
        for (product, neighbour), weight in weights.items():
            contributions[product] += (
                scores[neighbour] * weight / weighted_degrees[neighbour]
            )
        scores = {
            product: 0.15 / len(weighted_degrees) + 0.85 * contributions[product]
            for product in weighted_degrees
        }
    expected = [
        (product, neighbour_counts[product], weighted_degrees[product], scores[product])
        for product in weighted_degrees
    ]
    assert_same_rows(queries.product_copurchase_rank(spark, rough_dir), expected)
