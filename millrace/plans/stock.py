"""Integrity checks and reports for the shop's loaded stores, shipments and inventory tables.

Inventory and shipments can be heavily skewed towards one store, so rows are always aggregated by
key before joining.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from millrace.operators.joins import balanced_join
from millrace.plans.shop_schema import SHIPMENT_STATUSES, SHOP_TABLES

OPEN_STATUSES = tuple(status for status in SHIPMENT_STATUSES if status != "DELIVERED")


def integrity_faults(
    stores: DataFrame,
    shipments: DataFrame,
    inventory: DataFrame,
    customers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Return duplicate keys and orphaned foreign keys, with the row count for each."""
    tables = {"stores": stores, "shipments": shipments, "inventory": inventory}
    foreign_keys = [
        ("shipments", "store", stores),
        ("shipments", "customer", customers),
        ("inventory", "store", stores),
        ("inventory", "product", products),
    ]

    def count_by_key(name: str, violation: str, key_col: str) -> DataFrame:
        labels = lit(name).alias("table_name"), lit(violation).alias("fault")
        grouped = tables[name].groupBy(*labels, col(key_col).alias("id_value"))
        return grouped.agg(count("*").alias("row_count"))

    duplicate_keys = [
        count_by_key(name, "repeated_key", SHOP_TABLES[name].identity).filter(
            col("row_count") > 1
        )
        for name in tables
    ]
    orphaned_keys = [
        count_by_key(name, f"unknown_{entity}", f"{entity}_id").join(
            parent_df.select(col(f"{entity}_id").alias("id_value")),
            "id_value",
            "left_anti",
        )
        for name, entity, parent_df in foreign_keys
    ]
    return reduce(DataFrame.unionByName, duplicate_keys + orphaned_keys)


def stock_report(
    stores: DataFrame, shipments: DataFrame, inventory: DataFrame, products: DataFrame
) -> DataFrame:
    """Report stock levels, stock value and the open shipment count for each store.

    A product's stock is the sum of its inventory rows at the store; 0 or less means sold out.
    Units with no known price are counted as unpriced and excluded from the stock value.
    """
    open_shipments = (
        shipments.filter(col("shipment_status").isin(*OPEN_STATUSES))
        .groupBy("store_id")
        .agg(count("*").alias("open_shipments"))
    )
    return (
        stores.groupBy("store_id")
        .agg(F.min("store_name").alias("store_name"))
        .join(_aggregate_stock_by_store(inventory, products), "store_id", "left")
        .join(open_shipments, "store_id", "left")
        .fillna(0)
    )


def _aggregate_stock_by_store(inventory: DataFrame, products: DataFrame) -> DataFrame:
    units, price = col("units"), col("unit_price")
    grouped = inventory.groupBy("store_id", "product_id")
    stock = grouped.agg(F.sum("product_inventory").alias("units"))
    prices = products.select("product_id", "unit_price")
    stock_with_prices = balanced_join(
        stock, prices, ["product_id"], "left", key_source=inventory
    )

    def sum_in_stock(amount: Column) -> Column:
        return F.sum(when(units > 0, amount))

    return stock_with_prices.groupBy("store_id").agg(
        count_if(units > 0).alias("products_in_stock"),
        count_if(units <= 0).alias("products_sold_out"),
        sum_in_stock(units).alias("units_in_stock"),
        sum_in_stock(units * price).cast("decimal(38,2)").alias("stock_value"),
        sum_in_stock(when(price.isNull(), units)).alias("unpriced_units"),
    )
