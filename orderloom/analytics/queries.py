"""Predefined analytics queries over a directory of extracts.

To run one against a loaded warehouse instead, pass a ``StoredStar`` to the underlying function.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.analytics import copurchases, customers, deliveries, payments, sales
from orderloom.cleaning.cleaners import clean_payments
from orderloom.defaults import AS_OF
from orderloom.operators.baskets import Baskets
from orderloom.operators.dedup import keep_first_sparse
from orderloom.sources.extracts import Extracts, read_table
from orderloom.storage.loading import upsert
from orderloom.storage.store import TableStore
from orderloom.warehouse.star import build_star_from_extracts


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivered sales by year, customer state and category, with drill-down subtotals."""
    return sales.revenue_cube(build_star_from_extracts(spark, data_dir))


def category_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily category revenue with 7-day, 28-day and month-to-date totals and growth."""
    return sales.category_revenue_trend(build_star_from_extracts(spark, data_dir))


def top_products_per_category(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return the top ``count`` products by revenue for each category and month."""
    return sales.top_products_per_category(
        build_star_from_extracts(spark, data_dir), count
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes: the first 80%, next 15% and last 5% of revenue."""
    return sales.product_abc_classes(build_star_from_extracts(spark, data_dir))


def order_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders and cancellations by weekday and hour, for staffing and campaign timing."""
    return sales.order_time_profile(build_star_from_extracts(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month."""
    return sales.estimate_order_value_quantiles(
        build_star_from_extracts(spark, data_dir)
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile payments against order values to find unpaid orders and orphaned payments."""
    star = build_star_from_extracts(spark, data_dir)
    return payments.reconcile_payments(star, _load_payments(spark, data_dir))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly orders, amount, share and mean installments for each payment type."""
    return payments.compute_payment_mix(
        build_star_from_extracts(spark, data_dir), _load_payments(spark, data_dir)
    )


def installment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split payments into installments to project the cash flow from each month's sales."""
    star = build_star_from_extracts(spark, data_dir)
    return payments.build_installment_schedule(star, _load_payments(spark, data_dir))


def delivery_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery time and on-time rate for each lane (seller state to customer state)."""
    return deliveries.delivery_lanes(build_star_from_extracts(spark, data_dir))


def fulfilment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly order counts and durations for approval, carrier handover and delivery."""
    return deliveries.compute_fulfilment_funnel(
        build_star_from_extracts(spark, data_dir)
    )


def shipping_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each seller's missed shipping deadlines and the late deliveries that followed."""
    return deliveries.shipping_limit_breaches(build_star_from_extracts(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-of-day count and value of open orders, and the count of overdue orders."""
    return deliveries.open_order_backlog(build_star_from_extracts(spark, data_dir))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order status transitions to surface returns and unreported steps."""
    return deliveries.compute_status_transitions(
        read_table(spark, data_dir, "order_updates")
    )


def customer_lifetime_value(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Summarize orders, spend and gaps between orders per unique customer, across accounts."""
    return customers.compute_lifetime_value(
        build_star_from_extracts(spark, data_dir), as_of
    )


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Assign each unique customer quintile scores (1 to 5) for recency, frequency and spend."""
    return customers.compute_rfm_scores(
        customers.compute_rfm_measures(build_star_from_extracts(spark, data_dir), as_of)
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts belonging to one customer by following shared ids and merges transitively."""
    return customers.resolve_identities(
        Extracts(spark, data_dir)["customers"],
        read_table(spark, data_dir, "customer_updates"),
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert daily HLL sketches and estimate daily, weekly and monthly active customers."""
    store = TableStore.at(spark, target)
    upsert(
        store,
        customers.DAILY_BUYERS,
        customers.daily_buyers(build_star_from_extracts(spark, data_dir)),
    )
    return customers.estimate_active_customers(store.read(customers.DAILY_BUYERS))


def products_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 2
) -> DataFrame:
    """Find product pairs that co-occur in orders, with their lift."""
    return copurchases.find_copurchase_pairs(_baskets(spark, data_dir), min_orders)


def frequent_product_sets(
    spark: SparkSession,
    data_dir: str,
    min_baskets: int = 5,
    min_size: int = 2,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets (two to four products by default) as candidates for bundles."""
    baskets = _baskets(spark, data_dir)
    return copurchases.find_frequent_itemsets(baskets, min_baskets, min_size, max_size)


def product_copurchase_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Rank products by PageRank in the co-purchase graph to find those that drive cross-sales."""
    star = build_star_from_extracts(spark, data_dir, dedup=keep_first_sparse)
    return copurchases.rank_products(star, iterations)


def _load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_payments(Extracts(spark, data_dir)["order_payments"])


def _baskets(spark: SparkSession, data_dir: str) -> Baskets:
    return copurchases.build_order_baskets(build_star_from_extracts(spark, data_dir))
