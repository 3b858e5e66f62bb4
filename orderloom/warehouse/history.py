"""Customer account history (SCD Type 2) and point-in-time queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.cleaning.cleaners import clean_customer_updates
from orderloom.functions.numbers import total
from orderloom.operators.dedup import keep_last
from orderloom.operators.joins import lookup
from orderloom.operators.ordered import OrderedRows, as_of_join
from orderloom.storage.store import TableStore
from orderloom.warehouse.keys import IntegrityError
from orderloom.warehouse.rows import CUSTOMER_ATTRIBUTES, build_customer_rows
from orderloom.warehouse.star import Star
from orderloom.warehouse.tables import CUSTOMER_HISTORY


def account_states(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Return every recorded account state from cleaned customers and the raw change feed.

    The extract row is the initial state and has a null ``valid_from``. Changes to an account with
    the same timestamp are deduplicated, keeping the highest ``update_id``.
    """
    changes = build_customer_rows(
        clean_customer_updates(updates), carry=("changed_at", "update_id")
    )
    deduplicated = keep_last(changes, ["customer_id", "changed_at"], "update_id").drop(
        "update_id"
    )
    return build_customer_rows(customers, carry=()).unionByName(
        deduplicated.withColumnRenamed("changed_at", "valid_from"),
        allowMissingColumns=True,
    )


def account_versions(states: DataFrame) -> DataFrame:
    """Build one numbered account version per attribute change, without gaps or overlaps."""
    attributes = F.struct(*CUSTOMER_ATTRIBUTES)
    versions = (
        OrderedRows.of(states, ["customer_id"], ["valid_from"])
        .last_before(previous=attributes)
        .where(~attributes.eqNullSafe(F.col("previous")))
        .sum_before(earlier_versions=F.lit(1))
        .first_after(valid_to=F.col("valid_from"))
    )
    return versions.rows.select(
        "customer_id",
        (F.col("earlier_versions") + 1).cast("int").alias("version_no"),
        *CUSTOMER_ATTRIBUTES,
        "valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def load_customer_history(store: TableStore, versions: DataFrame) -> int:
    """Overwrite the history table, raising unless each account has exactly one current version."""
    draft = store.draft(CUSTOMER_HISTORY, versions)
    current_counts = draft.rows.groupBy("customer_id").agg(
        F.count_if("is_current").alias("versions")
    )
    invalid_count = current_counts.where("versions != 1").count()
    if invalid_count:
        raise IntegrityError(
            f"{invalid_count} accounts do not have exactly one current version"
        )
    return draft.replace()


def revenue_by_state_at_purchase(star: Star, history: DataFrame) -> DataFrame:
    """Aggregate delivered orders and revenue by month and the buyer's home state at purchase time.

    ``history`` holds account states or versions. ``moved_orders`` counts orders placed from a state
    other than the customer's current one.
    """
    locations = history.select("customer_id", "valid_from", "state")
    orders = star.fact_orders.where(
        "order_status = 'delivered' and order_date is not null"
    ).select(
        F.col("source_customer_id").alias("customer_id"),
        F.col("order_purchase_timestamp").alias("purchased_at"),
        "order_month",
        "total_revenue",
    )
    orders_with_location = as_of_join(
        orders, locations, "customer_id", "purchased_at", "valid_from", name="home"
    )
    # Wrap valid_from in a struct so the initial state's null sorts first instead of being ignored.
    current_locations = locations.groupBy("customer_id").agg(
        F.max_by("state", F.struct("valid_from")).alias("current_state")
    )
    has_moved = F.isnotnull("home") & ~F.col("home.state").eqNullSafe(
        F.col("current_state")
    )
    return (
        lookup(orders_with_location, current_locations, "customer_id", "left")
        .groupBy("order_month", F.coalesce("home.state", F.lit("NONE")).alias("state"))
        .agg(
            F.count("*").alias("total_orders"),
            total("total_revenue").alias("revenue"),
            F.count_if(has_moved).alias("moved_orders"),
        )
    )
