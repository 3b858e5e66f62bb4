"""Test analyses and quality checks on small synthetic datasets with hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from orderloom.analytics import customers, deliveries, payments, sales
from orderloom.cleaning.cleaners import clean_customers, clean_payments
from orderloom.quality import anomalies
from orderloom.quality.constraints import check_constraints, check_primary_keys
from orderloom.quality.volume import detect_volume_anomalies
from orderloom.reports import standard
from orderloom.reports.reconciliation import reconcile_reports
from orderloom.reports.refresh import REPORT_CONSTRAINTS
from orderloom.sources.landed import find_duplicate_files
from orderloom.warehouse import history
from orderloom.warehouse.tables import STAR_CONSTRAINTS
from tests.shop import customer, item, order, product, raw_datasets, build_star
from tests.support import assert_same_rows, frame, sorted_rows

JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))


def make_payment(
    order_id: str,
    sequence_no: int,
    payment_type: str | None,
    installments: int,
    value: str,
) -> dict:
    columns = (
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    )
    return {"order_id": order_id} | dict(
        zip(columns, (sequence_no, payment_type, installments, value))
    )


@pytest.fixture(scope="module")
def raw(spark):
    def make_milestones(approved_at: str, shipped_at: str) -> dict:
        return {
            "order_approved_at": approved_at,
            "order_delivered_carrier_date": shipped_at,
        }

    return raw_datasets(
        spark,
        orders=[
            order("a", "x", "2024-01-30", delivered="2024-02-01", promised="2024-02-01")
            | make_milestones("2024-01-30 06:00:00", "2024-01-31 06:00:00"),
            order("b", "y", "2024-02-01", delivered="2024-02-05", promised="2024-02-03")
            | make_milestones("2024-02-02", "2024-02-01 12:00:00"),
            order("c", "z", "2024-02-02", "shipped"),
            order("d", "stranger", "2024-02-02"),
            order("e", "z", "2024-02-03", "canceled"),
        ],
        order_items=[
            item(
                "a",
                1,
                "ball",
                "s",
                "39",
                "1",
                shipping_limit_date="2024-01-31 06:00:00",
            ),
            item("a", 2, "ball", "s", "40", shipping_limit_date="2024-01-31 04:00:00"),
            item("b", 1, "kite", "s", "15", shipping_limit_date="2024-02-01 08:00:00"),
            item("c", 1, "ball", "s", "7"),
            item("d", 1, "yoyo", "gone", "5"),
            item("d", 2, "gone", "s", "3"),
        ],
        order_payments=[
            make_payment("a", 1, " Card", 3, "10.00"),
            make_payment("a", 2, "voucher", 0, "69.99"),
            make_payment("b", 1, None, 25, "15.02"),
            make_payment("c", 1, "card", 1, "-1"),
            make_payment("stray", 1, "card", 1, "2"),
        ],
        customers=[
            customer("x", "ann", customer_state="AA"),
            customer("y", "ann", customer_state="aa"),
            customer("z", "bo"),
        ],
        products=[
            product(product_id, "toys") for product_id in ("ball", "kite", "yoyo")
        ],
        sellers=[{"seller_id": "s", "seller_state": "bb"}],
    )


@pytest.fixture(scope="module")
def star(raw):
    return build_star(raw).materialized()


def test_payments(star, raw):
    payments_df = clean_payments(raw["order_payments"])
    assert_same_rows(
        payments.build_installment_schedule(star, payments_df),
        [
            (JAN, JAN, 2, Decimal("73.32")),
            (JAN, FEB, 1, Decimal("3.33")),
            (JAN, MAR, 1, Decimal("3.34")),
            (FEB, FEB, 1, Decimal("15.02")),
        ],
    )
    reconciled_df = payments.reconcile_payments(star, payments_df).select(
        "order_id", "verdict"
    )
    assert dict(reconciled_df.collect()) == {
        "a": "matched",
        "b": "overpaid",
        "c": "underpaid",
        "d": "unpaid",
        "e": "no_items",
        "stray": "no_order",
    }
    assert_same_rows(
        payments.compute_payment_mix(star, payments_df),
        [
            (JAN, "card", 1, 1, 10, 10 / 79.99, 3),
            (JAN, "voucher", 1, 1, Decimal("69.99"), 69.99 / 79.99, None),
            (FEB, "card", 1, 1, -1, -1 / 14.02, 1),
            (FEB, "unknown", 1, 1, Decimal("15.02"), 15.02 / 14.02, None),
        ],
    )


def test_sales(star):
    assert_same_rows(
        sales.revenue_cube(star),
        [
            (year, state, category, *totals)
            for year in ("2024", "ALL")
            for category in ("toys", "ALL")
            for state, *totals in (
                ("aa", 2, 3, 95),
                ("NONE", 1, 1, 5),
                ("ALL", 3, 4, 100),
            )
        ],
    )
    assert [row[2:] for row in sorted_rows(sales.category_revenue_trend(star))] == [
        (80, 80, 80, 80, None),
        (0, 80, 80, 80, None),
        (15, 95, 95, 15, None),
        (5, 100, 100, 20, None),
    ]
    assert_same_rows(
        sales.top_products_per_category(star, count=1),
        [(JAN, "toys", 1, "ball", 2, 80, 1.0), (FEB, "toys", 1, "kite", 1, 15, 0.75)],
    )
    assert_same_rows(
        sales.product_abc_classes(star),
        [
            ("ball", 80, 1, 0.8, "A"),
            ("kite", 15, 2, 0.95, "B"),
            ("yoyo", 5, 3, 1.0, "C"),
        ],
    )


def test_deliveries(star):
    assert_same_rows(deliveries.delivery_lanes(star), [("bb", "aa", 2, 3.0, 2, 4, 0.5)])
    assert_same_rows(
        deliveries.shipping_limit_breaches(star), [("s", 3, 2, 2 / 3, 3.0, 1)]
    )
    assert_same_rows(
        deliveries.compute_fulfilment_funnel(star),
        [
            (JAN, "approval", 1, 1, 1.0, 6, 6),
            (JAN, "handover", 1, 1, 1.0, 24, 24),
            (JAN, "transit", 1, 1, 1.0, 18, 18),
            (FEB, "approval", 4, 1, 0.25, 24, 24),
            (FEB, "handover", 1, 0, 0.0, None, None),
            (FEB, "transit", 0, 0, None, None, None),
        ],
    )
    backlog = [row[1:] for row in sorted_rows(deliveries.open_order_backlog(star))]
    assert backlog == [(1, 80, 0)] * 2 + [
        (1, 15, 0),
        (2, 22, 0),
        (2, 22, 0),
        (2, 22, 1),
        (1, 7, 0),
    ]
    assert_same_rows(
        anomalies.find_timeline_violations(star.orders),
        [
            ("b", "carrier_before_approval", 43200),
            ("d", "delivered_without_date", None),
        ],
    )


def test_customers(star):
    last_order_date = date(2024, 2, 2)
    as_of = date(2024, 2, 10)
    assert_same_rows(
        customers.compute_lifetime_value(star, as_of),
        [
            ("ann", 2, 2, 95, date(2024, 1, 30), FEB, 2, 2),
            ("bo", 1, 1, 7, last_order_date, last_order_date, None, None),
        ],
    )
    assert_same_rows(
        customers.compute_rfm_scores(customers.compute_rfm_measures(star, as_of)),
        [("ann", 9, 2, 95, 1, 3, 3), ("bo", 8, 1, 7, 3, 1, 1)],
    )


def test_account_history(spark, star, raw):
    noop_update_at = datetime(2024, 1, 2)
    moved_at = datetime(2024, 1, 31)
    updates_df = frame(
        spark,
        "update_id long, customer_state string, changed_at timestamp_ntz",
        [
            (1, " aa", noop_update_at),
            (2, "overruled", moved_at),
            (3, "cc", moved_at),
            (3, "cc", moved_at),
        ],
    ).selectExpr("*", "'x' as customer_id", "'ann' as customer_unique_id")
    updates_df = updates_df.unionByName(
        raw["customers"].limit(0), allowMissingColumns=True
    )
    states_df = history.account_states(clean_customers(raw["customers"]), updates_df)
    versions_df = history.account_versions(states_df).where("customer_id = 'x'")
    assert_same_rows(
        versions_df.select(
            "version_no", "state", "valid_from", "valid_to", "is_current"
        ),
        [(1, "aa", None, moved_at, False), (2, "cc", moved_at, None, True)],
    )
    assert_same_rows(
        history.revenue_by_state_at_purchase(star, states_df),
        [(JAN, "aa", 1, 80, 1), (FEB, "aa", 1, 15, 0), (FEB, "NONE", 1, 8, 0)],
    )


def test_reconciliation(star):
    reports = (
        standard.category_performance,
        standard.seller_performance,
        standard.customer_cohort,
    )
    assert_same_rows(
        reconcile_reports(star, *(report(star) for report in reports)),
        [(JAN, 80, 0, 0, 0, 0, 80, 80, 80), (FEB, 30, 7, 3, 5, 8, 20, 18, 22)],
    )


def test_transition_duration_is_measured_from_first_update_in_status(spark):
    start = datetime(2024, 1, 1)
    events = [(1, "shipped"), (100, "Shipped "), (101, "delivered"), (101, "delivered")]
    updates_df = frame(
        spark,
        "update_id long, order_id string, order_status string, changed_at timestamp_ntz",
        [(hour, "a", status, start + timedelta(hours=hour)) for hour, status in events],
    )
    assert_same_rows(
        deliveries.compute_status_transitions(updates_df),
        [("shipped", "delivered", 1, 100)],
    )


@pytest.mark.parametrize(
    ("usual", "last", "verdicts"),
    [
        (19, 19, ["normal", "low"]),
        (19, 40, ["high", "low"]),
        (2, 5, ["normal", "normal"]),
    ],
)
def test_volume_drops_and_spikes_are_flagged_only_when_significant(
    spark, usual, last, verdicts
):
    days = [day for day in range(35) for _ in range(usual)] + [35] * last
    start = datetime(2024, 1, 1)
    arrivals_df = frame(
        spark, "landed_at timestamp_ntz", [(start + timedelta(day),) for day in days]
    )
    results = sorted_rows(
        detect_volume_anomalies(arrivals_df, as_of=JAN + timedelta(36))
    )
    assert [row[-1] for row in results] == ["new"] * 28 + ["normal"] * 7 + verdicts


def test_detects_duplicate_files_and_suggests_id_repairs(spark):
    files = [
        (1, "orders", "x"),
        (2, "sellers", "x"),
        (3, "orders", "x"),
        (4, "orders", "x "),
    ]
    duplicates_df = find_duplicate_files(
        frame(spark, "file_id long, dataset string, content string", files)
    )
    assert_same_rows(duplicates_df, [(3, "orders", 1)])
    child_df, parent_df = (
        frame(spark, "id string", [(id_,) for id_ in ids])
        for ids in ([" A", " A", "a", "Bb", "c", None], ["a", "bb", "BB"])
    )
    assert_same_rows(
        anomalies.suggest_id_repairs(child_df, parent_df, "id"), [(" A", "a", 2)]
    )


def test_detects_surrogate_and_report_key_violations(spark):
    tables = {
        "dim_sellers": frame(
            spark, "seller_key long, seller_id string", [(1, "a"), (1, "b")]
        ),
        "fact_orders": frame(
            spark,
            "order_key long, order_id string, total_revenue double",
            [(1, "a", 1e10), (None, "a", 1e9)],
        ),
        "seller_performance": frame(
            spark,
            "report_month date, seller_key long",
            [(JAN, 1), (JAN, 1), (JAN, 1), (None, 2)],
        ),
    }
    constraints = STAR_CONSTRAINTS | REPORT_CONSTRAINTS
    primary_key_violations = [
        ("dim_sellers", "unique", 1),
        ("fact_orders", "not_null", 1),
        ("seller_performance", "unique", 2),
        ("seller_performance", "not_null", 1),
        ("seller_performance", "foreign_key", 1),
    ]
    other_violations = [("fact_orders", "unique", 1), ("fact_orders", "number_size", 1)]
    for check, extra_violations in (
        (check_primary_keys, []),
        (check_constraints, other_violations),
    ):
        failed_df = (
            check(tables, constraints)
            .where("not passed")
            .select("dataset", "rule", "violations")
        )
        assert_same_rows(failed_df, primary_key_violations + extra_violations)
