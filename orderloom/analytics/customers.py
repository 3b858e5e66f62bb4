"""Customer analytics. A unique customer (``customer_unique_id``) has one or more accounts."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.numbers import total
from orderloom.operators.components import connected_components
from orderloom.operators.frames import explode_records, union_all
from orderloom.operators.joins import lookup
from orderloom.operators.quantiles import value_ranks
from orderloom.quality.profiling import HLL_LOG_REGISTERS
from orderloom.runtime import checkpoint
from orderloom.storage.store import Table
from orderloom.warehouse.star import Star

PERSON_KEY = "customer_unique_id"
DAILY_BUYERS = Table("metrics", "daily_buyers", ("report_date",))
ACTIVE_WINDOW_DAYS = (1, 7, 30)
MAX_RFM_SCORE = 5


def get_valid_orders(star: Star, as_of: date) -> DataFrame:
    """Return non-canceled orders placed by known customers on or before ``as_of``."""
    not_canceled = ~F.col("order_status").eqNullSafe("canceled")
    return star.with_customer(
        star.fact_orders.where(
            not_canceled & (F.col("order_date") <= as_of.isoformat())
        )
    )


def compute_lifetime_value(star: Star, as_of: date) -> DataFrame:
    """Summarize accounts, orders, revenue, first/last order date and gaps per unique customer."""
    orders = checkpoint(
        get_valid_orders(star, as_of).select(
            PERSON_KEY, "customer_key", "order_date", "total_revenue"
        )
    )
    accounts = orders.groupBy(PERSON_KEY).agg(
        F.count_distinct("customer_key").alias("accounts")
    )
    # Pre-aggregate by day to cap each window partition at one row per date, even for resellers.
    daily_totals = orders.groupBy(PERSON_KEY, "order_date").agg(
        F.count("*").alias("orders"), F.sum("total_revenue").alias("spent")
    )
    next_order_date = F.lead("order_date").over(
        Window.partitionBy(PERSON_KEY).orderBy("order_date")
    )
    same_day_gap = F.when(F.col("orders") > 1, 0)
    customer_metrics = (
        daily_totals.withColumn("pause", F.datediff(next_order_date, "order_date"))
        .groupBy(PERSON_KEY)
        .agg(
            F.sum("orders").alias("total_orders"),
            total("spent").alias("revenue"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.min_by(F.coalesce(same_day_gap, "pause"), "order_date").alias(
                "days_to_second_order"
            ),
            F.max(F.coalesce("pause", same_day_gap)).alias("longest_gap_days"),
        )
    )
    return accounts.join(customer_metrics, PERSON_KEY)


def compute_rfm_measures(star: Star, as_of: date) -> DataFrame:
    """Compute recency in days, order frequency and monetary value (RFM) per unique customer."""
    return (
        get_valid_orders(star, as_of)
        .groupBy(PERSON_KEY)
        .agg(
            F.datediff(F.lit(as_of.isoformat()), F.max("order_date")).alias(
                "recency_days"
            ),
            F.count("*").alias("frequency"),
            total("total_revenue").alias("monetary"),
        )
    )


def compute_rfm_scores(measures: DataFrame) -> DataFrame:
    """Score each RFM measure from 1 to 5 by the exact share of customers ranked strictly worse."""
    customers = checkpoint(measures)
    rank_exprs = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    unpivoted = customers.select(
        explode_records(
            {"measure": F.lit(name), "merit": expr} for name, expr in rank_exprs.items()
        )
    )
    # Scoring only needs the minimum value for each score, so at most 15 rows are collected.
    thresholds = (
        value_ranks(unpivoted, ["measure"], "merit")
        .groupBy(
            "measure", F.expr(f"1 + {MAX_RFM_SCORE} * below div rows").alias("score")
        )
        .agg(F.min("merit").alias("merit"))
        .collect()
    )

    def build_score(name: str) -> Column:
        candidate_scores = [
            F.when(rank_exprs[name] >= row.merit, row.score)
            for row in thresholds
            if row.measure == name
        ]
        return F.array_max(F.array(F.lit(1), *candidate_scores))

    return customers.withColumns({name: build_score(name) for name in rank_exprs})


def resolve_identities(*sources: DataFrame) -> DataFrame:
    """Group accounts that are transitively linked by shared unique customer ids.

    Each row in ``sources`` links a ``customer_id`` to a ``customer_unique_id``. The smallest
    ``customer_id`` in a group becomes its ``group_id``.
    """
    links = checkpoint(
        union_all(source.select("customer_id", PERSON_KEY) for source in sources)
        .dropna()
        .distinct()
    )
    # Nodes are unique customer ids, connected only by accounts that have had more than one. The
    # iterations therefore process just the merges and skip the many accounts with a single id.
    account_nodes = links.groupBy("customer_id").agg(F.min(PERSON_KEY).alias("node"))
    roots = connected_components(
        lookup(links, account_nodes, "customer_id").select(PERSON_KEY, "node")
    )
    accounts = checkpoint(
        lookup(account_nodes, roots, "node", "left").select(
            "customer_id", F.coalesce("root", "node").alias("root")
        )
    )
    groups = (
        union_all([accounts, roots])
        .groupBy("root")
        .agg(
            F.min("customer_id").alias("group_id"),
            F.count("customer_id").alias("group_accounts"),
            (F.count("node") + 1).alias("group_person_ids"),
        )
    )
    return lookup(accounts, groups, "root").drop("root")


def daily_buyers(star: Star) -> DataFrame:
    """Return the order count and a mergeable HLL sketch of unique customers per purchase date."""
    return (
        star.with_customer(star.orders.where(F.isnotnull("order_date")))
        .groupBy(F.col("order_date").alias("report_date"))
        .agg(
            F.count("*").alias("total_orders"),
            F.hll_sketch_agg(F.xxhash64(PERSON_KEY), HLL_LOG_REGISTERS).alias("buyers"),
        )
    )


def estimate_active_customers(
    summaries: DataFrame, window_days: tuple[int, ...] = ACTIVE_WINDOW_DAYS
) -> DataFrame:
    """Estimate active customers over each day's trailing windows from ``daily_buyers`` sketches."""
    age = F.col("age")
    estimates = {
        f"active_{days}d": F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < days, F.col("buyers")))
        )
        for days in window_days
    }
    return (
        summaries.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("report_date", age).alias("report_date"))
        .agg(
            F.sum(F.when(age == 0, F.col("total_orders"))).alias("total_orders"),
            *(estimate.alias(name) for name, estimate in estimates.items()),
        )
        .where(F.isnotnull("total_orders"))
    )
