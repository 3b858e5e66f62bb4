"""Payment analytics. ``payments`` must be typed, with one row per order and sequence number."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.numbers import TOTAL_TYPE, ratio, total
from orderloom.functions.text import first_matching_label, tidy
from orderloom.operators.joins import lookup
from orderloom.warehouse.star import Star

MAX_INSTALLMENTS = 24
TOLERANCE = Decimal("0.01")


def reconcile_payments(star: Star, payments: DataFrame) -> DataFrame:
    """Reconcile payment totals against order values, including payments with no matching order."""
    orders = star.fact_orders.selectExpr(
        "order_id", "total_order_value as order_value", "true as found"
    )
    payment_totals = payments.groupBy("order_id").agg(
        F.count("*").alias("payments"), F.sum("payment_value").alias("paid")
    )
    difference = F.col("difference")
    status_rules = {
        "no_order": F.isnull("found"),
        "no_items": F.isnull("order_value"),
        "unpaid": F.col("payments") == 0,
        "matched": F.abs(difference) <= TOLERANCE,
        "overpaid": difference > 0,
    }
    return (
        orders.join(payment_totals, "order_id", "full")
        .withColumns(
            {
                "payments": F.zeroifnull("payments"),
                "paid": F.zeroifnull("paid").try_cast(TOTAL_TYPE),
            }
        )
        .withColumn(
            "difference", (F.col("paid") - F.col("order_value")).try_cast(TOTAL_TYPE)
        )
        .withColumn(
            "verdict", first_matching_label(status_rules, otherwise="underpaid")
        )
        .drop("found")
    )


def compute_payment_mix(star: Star, payments: DataFrame) -> DataFrame:
    """Compute orders, amount, share and mean installments per purchase month and payment type."""
    months = star.orders.where(F.isnotnull("order_month")).select(
        "order_id", "order_month"
    )
    payment_type = F.coalesce(tidy("payment_type"), F.lit("unknown")).alias(
        "payment_type"
    )
    mix = (
        lookup(payments, months, "order_id")
        .groupBy("order_month", payment_type)
        .agg(
            F.count("*").alias("payments"),
            F.count_distinct("order_id").alias("total_orders"),
            total("payment_value").alias("amount"),
            F.avg(_valid_installments()).alias("avg_installments"),
        )
    )
    share = ratio(
        F.col("amount"), F.sum("amount").over(Window.partitionBy("order_month"))
    )
    return mix.select(
        *mix.columns[:-1], share.alias("amount_share"), "avg_installments"
    )


def build_installment_schedule(star: Star, payments: DataFrame) -> DataFrame:
    """Compute installment amounts by purchase month and due month.

    The final installment absorbs the rounding remainder.
    """
    not_canceled = ~F.col("order_status").eqNullSafe("canceled")
    months = star.orders.where(F.isnotnull("order_month") & not_canceled).select(
        "order_id", "order_month"
    )
    terms = payments.where("payment_value > 0").select(
        "order_id",
        F.coalesce(_valid_installments(), F.lit(1)).alias("term"),
        (F.col("payment_value") * 100).cast("bigint").alias("cents"),
    )
    # Payments with the same month and term share due dates, so aggregate them before exploding.
    plans = (
        lookup(terms, months, "order_id")
        .groupBy("order_month", "term")
        .agg(
            F.count("*").alias("payments"),
            F.sum("cents").alias("cents"),
            F.sum(F.expr("cents div term")).alias("regular_cents"),
        )
    )
    last_step = F.col("term") - 1
    regular_cents = F.col("regular_cents")
    due_cents = F.when(F.col("step") < last_step, regular_cents).otherwise(
        F.col("cents") - regular_cents * last_step
    )
    return (
        plans.withColumn("step", F.explode(F.sequence(F.lit(0), last_step)))
        .groupBy("order_month", F.add_months("order_month", "step").alias("due_month"))
        .agg(
            F.sum("payments").alias("installments"),
            total(due_cents.cast("decimal(20,0)") / 100).alias("amount_due"),
        )
    )


def _valid_installments() -> Column:
    installments = F.col("payment_installments")
    return F.when(installments.between(1, MAX_INSTALLMENTS), installments)
