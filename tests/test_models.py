"""Evaluate models against holdout data and simple baselines, and check for data leakage."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from orderloom.cleaning.cleaners import clean_products
from orderloom.definitions import build_sql
from orderloom.models import (
    categories,
    customers,
    delivery,
    demand,
    queries,
    recommendations,
)
from orderloom.models.freight import FreightModel
from orderloom.runtime import run_concurrently
from orderloom.sources.extracts import Extracts
from tests.shop import customer, order, raw_datasets, build_star
from tests.support import assert_same_rows, frame, sorted_rows, open_duckdb


def select(data_dir: str, columns: str, query_name: str, predicate: str) -> list[tuple]:
    return (
        open_duckdb(data_dir)
        .sql(f"SELECT {columns} FROM ({build_sql(query_name)}) WHERE {predicate}")
        .fetchall()
    )


def area_under_curve(rows: list, label_col: str, score_col: str) -> float:
    positives, negatives = (
        np.array([row[score_col] for row in rows if row[label_col] == label])
        for label in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def without_orders_from(spark, data_dir: str, cutoff: date):
    """Build the star schema, excluding orders placed on or after ``cutoff``."""
    raw = dict(Extracts(spark, data_dir))
    future_orders_df = build_star(raw).orders.where(
        F.col("order_date") >= cutoff.isoformat()
    )
    return build_star(
        raw | {"orders": raw["orders"].join(future_orders_df, "order_id", "left_anti")}
    )


def test_late_risk_ranks_late_orders_higher_and_saved_model_scores_new_orders(
    spark, medium_dir, tmp_path
):
    predictions = queries.late_delivery_risk(
        spark, medium_dir, model_dir=str(tmp_path / "model")
    ).collect()
    holdout_filter = """order_status = 'delivered' AND order_date >= '2024-07-01'
        AND is_delivered_on_time IS NOT NULL"""
    expected = select(
        medium_dir, "order_id, NOT is_delivered_on_time", "dated_orders", holdout_filter
    )
    assert_same_rows([row[:2] for row in predictions], expected)
    assert area_under_curve(predictions, "is_late", "risk") > 0.72

    orders_with_same_features = [
        order(
            "quick", "x", "2025-01-06", delivered="2025-01-07", promised="2025-01-20"
        ),
        order(
            "open",
            "x",
            "2025-01-06",
            "created",
            promised="2025-01-20",
            order_approved_at="2025-01-19",
        ),
    ]
    star = build_star(raw_datasets(spark, orders=orders_with_same_features))
    model = LogisticRegressionModel.load(f"{tmp_path}/model/model")
    seller_stats_df = spark.read.parquet(f"{tmp_path}/model/sellers")
    risks_df = delivery.score_late_risk(
        model, delivery.build_purchase_features(star, star.orders, seller_stats_df)
    )
    first_risk, second_risk = (row.risk for row in risks_df.select("risk").collect())
    assert 0 < first_risk == second_risk < 1


def test_delivery_days_estimate_beats_median_baseline(spark, medium_dir):
    predictions = queries.delivery_days_estimate(spark, medium_dir).collect()
    delivered_filter = "order_status = 'delivered' AND delivery_days >= 0 AND "
    expected = select(
        medium_dir,
        "order_id, delivery_days",
        "dated_orders",
        delivered_filter + "order_date >= '2024-07-01'",
    )
    assert_same_rows([row[:2] for row in predictions], expected)
    [(median,)] = select(
        medium_dir,
        "median(delivery_days)",
        "dated_orders",
        delivered_filter + "delivery_date < '2024-07-01'",
    )
    actual, predicted = np.array([row[1:] for row in predictions]).T
    assert abs(actual - predicted).mean() < 0.8 * abs(actual - median).mean()


def test_delivery_models_handle_empty_training_set(spark, rough_dir):
    risks = queries.late_delivery_risk(
        spark, rough_dir, cutoff=date(2000, 1, 1)
    ).collect()
    assert risks and {row.risk for row in risks} == {0.5}
    estimates = queries.delivery_days_estimate(
        spark, rough_dir, cutoff=date(2000, 1, 1)
    ).collect()
    assert estimates and all(
        row.predicted_days == pytest.approx(delivery.TYPICAL_DAYS) for row in estimates
    )


def test_expected_freight_matches_least_squares_fit(spark, rough_dir):
    items = open_duckdb(rough_dir).sql(build_sql("charged_items")).fetchall()
    features = np.array([(1, row[2], *row[4:]) for row in items], dtype=float)
    features /= np.linalg.norm(features, axis=0)
    fitted = features @ np.linalg.lstsq(features, [float(row[3]) for row in items])[0]
    expected = [(*row[:4], value) for row, value in zip(items, fitted)]
    assert_same_rows(queries.freight_cost_model(spark, rough_dir), expected)


def test_freight_model_handles_constant_and_collinear_features(spark):
    rows = [
        (weight, weight * 0.3, True, freight)
        for weight, freight in [(1.0, 3.0), (2.0, 6.0), (3.0, 6.0)]
    ]
    items_df = frame(
        spark,
        "weight_g double, volume_cm3 double, cross_state boolean, freight_value double",
        rows,
    )
    assert_same_rows(
        items_df.select(FreightModel.fit(items_df).expected_freight()),
        [(3.5,), (5.0,), (6.5,)],
    )


def test_category_suggestions_beat_majority_class_baseline(spark, medium_dir):
    suggestions = queries.product_category_suggestions(spark, medium_dir).collect()
    assert_same_rows(
        [row[:2] for row in suggestions],
        select(medium_dir, "product_id, category_name", "dim_products", "true"),
    )
    label_counts = Counter(
        row.category_name
        for row in suggestions
        if row.category_name not in ("", "unknown")
    )
    assert all(
        row.suggested_category in label_counts and 0 <= row.confidence <= 1
        for row in suggestions
    )
    assert sum(
        row.suggested_category == row.category_name for row in suggestions
    ) > 5 * max(label_counts.values())


def test_category_suggestions_have_no_label_leakage(spark, rough_dir):
    products_df = clean_products(Extracts(spark, rough_dir)["products"])
    is_target = F.col("product_id") == products_df.agg(F.max("product_id")).first()[0]
    modified_label = F.when(is_target, "one of a kind").otherwise(
        F.col("product_category_name")
    )
    before_df, after_df = (
        categories.suggest_categories(df).where(is_target).drop("category_name")
        for df in (
            products_df,
            products_df.withColumn("product_category_name", modified_label),
        )
    )
    assert_same_rows(after_df, before_df)
    small_sample_rows = categories.suggest_categories(
        products_df.orderBy("row_no").limit(9)
    ).collect()
    assert small_sample_rows and all(
        row[2:] == (None, None) for row in small_sample_rows
    )


def test_customer_segments_have_low_within_cluster_variance(spark, medium_dir):
    rows = queries.customer_segments(spark, medium_dir).collect()
    expected = select(
        medium_dir,
        "customer_unique_id, recency_days, frequency, monetary",
        "customer_rfm_scores",
        "true",
    )
    assert_same_rows([row[:4] for row in rows], expected)
    features = np.log1p(np.array([row[1:4] for row in rows], dtype=float).clip(0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row.segment for row in rows])
    centroids = np.array(
        [features[segments == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() > 0.97
    assert ((features - centroids[segments]) ** 2).sum() < 0.4 * (features**2).sum()


def test_propensity_predicts_repeat_purchases_without_leakage(spark, medium_dir):
    predictions = queries.repeat_purchase_propensity(spark, medium_dir).collect()
    expected = (
        open_duckdb(medium_dir).sql(build_sql("repeat_purchase_outcomes")).fetchall()
    )
    assert_same_rows([row[:3] for row in predictions], expected)
    assert area_under_curve(predictions, "ordered_again", "propensity") > 0.8

    star = without_orders_from(spark, medium_dir, queries.PURCHASE_CUTOFF)
    history_only_predictions = customers.predict_repeat_purchase(
        star, queries.PURCHASE_CUTOFF
    ).collect()
    assert {row[0]: row[3] for row in history_only_predictions} == pytest.approx(
        {row[0]: row[3] for row in predictions}
    )


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, large_dir
):
    past_purchases = defaultdict(set)
    future_purchases = defaultdict(set)
    columns = "customer_unique_id, product_id, order_date"
    not_null_filter = "customer_unique_id IS NOT NULL AND product_id IS NOT NULL"
    for buyer, product, order_date in select(
        large_dir, columns, "order_lines", not_null_filter
    ):
        (past_purchases if order_date < queries.PURCHASE_CUTOFF else future_purchases)[
            buyer
        ].add(product)
    buyer_counts = Counter(
        product for products in past_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recs_by_buyer = defaultdict(list)
    for buyer, *rec in sorted_rows(queries.product_recommendations(spark, large_dir)):
        recs_by_buyer[buyer].append(rec)

    assert recs_by_buyer.keys() == past_purchases.keys()
    hits = baseline_hits = 0
    for buyer, recs in recs_by_buyer.items():
        ranks, products, scores = zip(*recs)
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert (
            len(
                {product for product in products if product in buyer_counts}
                - past_purchases[buyer]
            )
            == 10
        )
        baseline_recs = [
            candidate
            for candidate in best_sellers[: 10 + len(past_purchases[buyer])]
            if candidate not in past_purchases[buyer]
        ]
        hits += not future_purchases[buyer].isdisjoint(products)
        baseline_hits += not future_purchases[buyer].isdisjoint(baseline_recs[:10])
    assert hits > 2 * baseline_hits


def test_recommends_remaining_products_when_most_are_already_purchased(spark):
    purchases = [("all", "a", f"p{i:02}") for i in range(40)]
    purchases += [("most", f"b{i}", f"p{i:02}") for i in range(37)]
    history_df = frame(
        spark,
        "customer_unique_id string, order_id string, product_id string",
        purchases,
    )
    assert sorted_rows(recommendations.recommend(history_df).drop("score")) == [
        ("most", 1, "p37"),
        ("most", 2, "p38"),
        ("most", 3, "p39"),
    ]


def test_forecast_beats_historical_mean_without_leakage(spark, large_dir):
    history_end = queries.DEMAND_HISTORY_END
    units_sold = Counter(
        select(
            large_dir,
            "category_name, order_date",
            "order_lines",
            "product_id IS NOT NULL",
        )
    )
    historical_units = Counter(
        category for category, day in units_sold.elements() if day <= history_end
    )
    history_days = (history_end - min(day for _, day in units_sold)).days + 1
    forecast = queries.category_demand_forecast(spark, large_dir).collect()
    assert Counter(row.category_name for row in forecast) == dict.fromkeys(
        historical_units, 28
    )
    assert all(
        row.actual_units == units_sold[row[:2]] and row.forecast_units >= 0
        for row in forecast
    )
    forecast_error = sum(abs(row.actual_units - row.forecast_units) for row in forecast)
    baseline_error = sum(
        abs(row.actual_units - historical_units[row.category_name] / history_days)
        for row in forecast
    )
    assert forecast_error < 0.95 * baseline_error

    holidays_df = spark.read.parquet(f"{large_dir}/holidays.parquet")
    history_only_forecast_df = demand.forecast_categories(
        without_orders_from(spark, large_dir, date(2024, 12, 2)),
        holidays_df,
        history_end,
    )
    assert_same_rows(
        history_only_forecast_df.drop("actual_units"),
        [(*row[:2], row.forecast_units) for row in forecast],
    )


@pytest.mark.parametrize("folder", ["rough_dir", "empty_dir"])
def test_all_models_return_finite_output_on_dirty_or_empty_data(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    models = [
        queries.late_delivery_risk,
        queries.delivery_days_estimate,
        queries.freight_cost_model,
        queries.product_category_suggestions,
        queries.customer_segments,
        queries.repeat_purchase_propensity,
        queries.product_recommendations,
        queries.category_demand_forecast,
    ]
    jobs = [lambda model=model: model(spark, data_dir).collect() for model in models]
    for rows in run_concurrently(spark, *jobs):
        assert bool(rows) == (folder == "rough_dir")
        assert all(np.isfinite(row[-1]) for row in rows)


def test_single_customer_forms_one_segment(spark):
    star = build_star(
        raw_datasets(
            spark,
            orders=[order("a", "x", "2024-01-01")],
            customers=[customer("x", "u")],
        )
    )
    rfm_df = queries.compute_rfm_measures(star, date(2024, 1, 3))
    assert sorted_rows(customers.segment_customers(rfm_df)) == [("u", 2, 1, 0, 0)]
