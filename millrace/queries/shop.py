"""Shop jobs on the ``shop_*`` tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from millrace.plans import customers, products, stock
from millrace.plans.shop import load_table, get_or_create_shop_table
from millrace.plans.shop_schema import SHOP_TABLES
from millrace.sources.catalog import create_scratch_database, qualified_name
from millrace.sources.tables import read_table
from millrace.workspace import new_scratch_path


def customers_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer table, clean it in place and return the result."""
    database = create_scratch_database(spark, "shop")
    table = get_or_create_shop_table(spark, database, "customers")
    table.replace(_read_customers(spark, data_dir))
    customers.clean_table(spark, database)
    return table.read()


def customers_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the customer table before and after cleaning."""
    return customers.quality_profile(_read_customers(spark, data_dir))


def contact_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile phone number lengths, ignoring any fractional part."""
    return customers.phone_length_profile(_read_customers(spark, data_dir))


def customers_name_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the customers whose names cleaning would derive from their email address."""
    return customers.name_preview(_read_customers(spark, data_dir))


def customers_email_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the email addresses that cleaning would change, with their old and new values."""
    return customers.email_preview(_read_customers(spark, data_dir))


def customers_phone_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the phone numbers that cleaning would change or leave too long."""
    return customers.phone_preview(_read_customers(spark, data_dir))


def product_details_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save product attributes to a catalog table and return its rows."""
    return products.save_details(
        _read_products(spark, data_dir), create_scratch_database(spark, "shop")
    )


def product_rating_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save product reviews to a catalog table and return its rows."""
    return products.save_ratings(
        _read_products(spark, data_dir), create_scratch_database(spark, "shop")
    )


def products_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join product attributes to reviews, reading both from their catalog tables."""
    return products.details_with_ratings(
        _read_products(spark, data_dir), create_scratch_database(spark, "shop")
    )


def product_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each product's sizes into rows."""
    return products.sizes(_read_products(spark, data_dir))


def brand_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate product counts and ratings by brand."""
    return products.brand_summary(_read_products(spark, data_dir))


def shop_inventory_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and union stores, shipments and inventory, with each row's existing or generated key."""
    labeled_dfs = [
        df.select(
            lit(name).alias("table_name"),
            col(SHOP_TABLES[name].identity).alias("row_key"),
            "*",
        )
        for name, df in _load_stock_tables(spark, data_dir).items()
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )
    return combined_df.drop("shipment_id", "inventory_id")


def shop_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys and orphaned foreign keys in loaded stores, shipments and inventory."""
    reference_dfs = {
        "customers": _read_customers(spark, data_dir),
        "products": _read_products(spark, data_dir),
    }
    return stock.integrity_faults(
        **_load_stock_tables(spark, data_dir), **reference_dfs
    )


def store_stock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stock levels, stock value and open shipments for each loaded store."""
    return stock.stock_report(
        **_load_stock_tables(spark, data_dir), products=_read_products(spark, data_dir)
    )


def _load_stock_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    database = create_scratch_database(spark, "shop")
    quarantine_path = new_scratch_path(spark, "quarantine")
    table_names = ("stores", "shipments", "inventory")
    for name in table_names:
        source_df = read_table(spark, data_dir, f"shop_{name}")
        load_table(
            source_df, database, name, f"{quarantine_path}/{name}", generate_keys=True
        )
    return {name: spark.table(qualified_name(database, name)) for name in table_names}


def _read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_customers")


def _read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_products")
