"""Incremental loads read only the affected month partitions and still match all existing rows."""

from datetime import datetime
from pathlib import Path

from pyspark.sql import functions as F

from orderloom.defaults import RUN_TIME
from orderloom.warehouse.keys import highest_key
from orderloom.warehouse.loading import Warehouse
from orderloom.warehouse.tables import DIM_DATE, FACT_ORDER_ITEMS, FACT_ORDERS, SELLER
from tests.shop import item, order, raw_datasets, seller

JUNE = datetime(2024, 6, 1)
JULY = datetime(2024, 7, 1)


def shipped(
    order_id: str, order_item_id: int, price: str, month: int, **overrides
) -> dict:
    shipping_limit = f"2024-{month:02d}-15"
    return item(
        order_id,
        order_item_id,
        "p",
        "s",
        price,
        shipping_limit_date=shipping_limit,
        **overrides,
    )


def test_highest_key_is_cached_until_external_write(spark, store):
    sellers_df = raw_datasets(spark, sellers=[seller("s"), seller("t")])["sellers"]
    assert highest_key(store, SELLER.table, SELLER.key) == 0
    Warehouse(store, RUN_TIME).load_sellers(sellers_df)
    stored_df = store.read(SELLER.table)
    max_key = stored_df.agg(F.max(SELLER.key)).first()[0]
    assert store.version(SELLER.table).notes["highest_key"] == max_key

    store.replace(
        SELLER.table, stored_df.withColumn(SELLER.key, F.col(SELLER.key) + 10)
    )
    assert highest_key(store, SELLER.table, SELLER.key) == max_key + 10
