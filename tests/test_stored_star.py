"""Check that analyses match between the stored star schema and the one derived from extracts."""

from datetime import date

import pytest

from orderloom.analytics import copurchases, customers, deliveries, sales
from orderloom.cleaning.cleaners import clean_all
from orderloom.defaults import AS_OF, RUN_TIME
from orderloom.models import delivery, demand, freight, recommendations
from orderloom.quality.anomalies import price_outliers
from orderloom.runtime import run_concurrently
from orderloom.sources.extracts import Extracts
from orderloom.storage.store import TableStore
from orderloom.warehouse.export import order_lines
from orderloom.warehouse.loading import Warehouse
from orderloom.warehouse.star import StoredStar, build_star_from_extracts
from tests.support import assert_same_rows

ANALYSES = {
    "cube": sales.revenue_cube,
    "lanes": deliveries.delivery_lanes,
    "breaches": deliveries.shipping_limit_breaches,
    "backlog": deliveries.open_order_backlog,
    "outliers": price_outliers,
    "lines": order_lines,
    "freight": freight.charged_items,
    "purchases": recommendations.purchases,
    "lifetime": lambda star: customers.compute_lifetime_value(star, AS_OF),
    "baskets": lambda star: copurchases.build_order_baskets(star).members,
    "features": lambda star: delivery.build_purchase_features(
        star, star.orders, delivery.compute_seller_stats(star, date(2024, 7, 1))
    ),
    "forecast": lambda star: demand.forecast_categories(star, None, date(2024, 12, 1)),
}


@pytest.fixture(scope="module")
def stars(spark, rough_dir):
    store = TableStore.at(spark)
    Warehouse(store, RUN_TIME).load_all(clean_all(Extracts(spark, rough_dir)))
    return StoredStar(store), build_star_from_extracts(spark, rough_dir)


@pytest.mark.parametrize("name", ANALYSES)
def test_stored_and_derived_results_match(spark, stars, name):
    jobs = [lambda star=star: ANALYSES[name](star).collect() for star in stars]
    stored_rows, derived_rows = run_concurrently(spark, *jobs)
    assert derived_rows
    assert_same_rows(stored_rows, derived_rows)
