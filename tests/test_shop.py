"""Loading and maintaining the shop tables. All customer data is synthetic."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, count_distinct

from millrace.plans import customers, products, shop
from millrace.plans.shop_schema import SHOP_TABLES
from millrace.sources.catalog import create_scratch_database, qualified_name
from millrace.sources.tables import read_table
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    inject_task_failure,
    collect_rows,
    collect_values,
)

CUSTOMER_SCHEMA = "customer_id bigint, email_address string, full_name string, contact_number decimal(14,1)"
ITEM_SCHEMA = "order_id int, line_item_id int, product_id int, unit_price int, quantity int, shipment_id int"


@pytest.fixture
def database(spark):
    return create_scratch_database(spark, "shop")


@pytest.fixture
def stored(spark, database):
    return lambda name: spark.table(qualified_name(database, name))


def test_all_seven_tables_are_documented_in_catalog(spark, database):
    shop.create_tables(spark, database)
    tables = [
        table for table in spark.catalog.listTables(database) if not table.isTemporary
    ]
    assert (
        sorted(table.name for table in tables) == sorted(SHOP_TABLES)
        and len(tables) == 7
    )
    for table in tables:
        columns = spark.catalog.listColumns(qualified_name(database, table.name))
        assert table.description and all(column.description for column in columns)


def test_load_casts_raw_strings_and_quarantines_invalid_rows(
    spark, table, database, stored, at
):
    time = "04-feb-2018 13.20.22.123456789"
    raw_df = table(
        [
            ("1", time, "7", " "),
            ("2", "04-XXX-2018", "7", "OPEN"),
            ("3", time, "", "OPEN"),
        ],
        "order_id string, order_datetime string, customer_id string, order_status string",
    )
    for _ in range(2):
        counts = shop.load_table(raw_df, database, "orders", at("rejected"))
    assert counts == {
        "table_name": "orders",
        "rows_read": 3,
        "rows_loaded": 1,
        "rows_rejected": 2,
    }
    expected_time = datetime(2018, 2, 4, 13, 20, 22, 123456)
    assert collect_rows(stored("orders")) == [(1, expected_time, 7, " ", None)]
    rejected = spark.read.parquet(at("rejected")).groupBy("reason", *raw_df.columns)
    assert collect_rows(rejected.agg(count_distinct("set_aside_at"))) == [
        ("missing customer_id", "3", time, "", "OPEN", 2),
        ("unreadable order_datetime", "2", "04-XXX-2018", "7", "OPEN", 2),
    ]


def test_load_generates_missing_keys_but_not_other_required_columns(
    table, database, stored, at
):
    shop.load_table(
        table([("Same",)] * 20, "store_name string"), database, "stores", at("bad")
    )
    assert sorted(collect_values(stored("stores").select("store_id"))) == list(
        range(1, 21)
    )
    with pytest.raises(ValueError, match="store_name"):
        shop.load_table(table([(1,)], "store_id int"), database, "stores", at("bad"))


@pytest.mark.parametrize("splits", [1, 5])
def test_generated_keys_continue_from_max_key_in_load_order(
    table, database, stored, at, splits
):
    rows = [(9, None, "c"), (1, 4, "a"), (5, None, "z"), (6, None, ""), (7, 40, None)]
    raw_df = table(rows, "load_seq int, store_id int, store_name string").repartition(
        splits
    )
    counts = shop.load_table(raw_df, database, "stores", at("bad"), generate_keys=True)
    assert (counts["rows_loaded"], counts["rows_rejected"]) == (3, 2)
    keys = collect_rows(stored("stores").select("store_id", "store_name"))
    assert keys == [(4, "a"), (41, "z"), (42, "c")]


def test_load_tables_reconciles_row_counts_and_rejects_null_keys(
    spark, table, database, at
):
    sources = {
        "stores": table(
            [(1, "A"), (1, "A"), (None, "B")], "store_id int, store_name string"
        ),
        "order_items": table([(1, 1, None, 1, 1, 9)], ITEM_SCHEMA),
    }
    counts = collect_rows(shop.load_tables(spark, sources, database, at("bad")))
    assert counts == [("order_items", 1, 0, 1), ("stores", 3, 2, 1)]


def test_statuses_are_validated_per_table(table):
    orders = table(
        [("PAID",), ("PAID",), ("DELIVERED",), (None,)], "order_status string"
    )
    shipments = table([("DELIVERED",), ("delivered",)], "shipment_status string")
    assert collect_rows(shop.check_statuses(orders, shipments)) == [
        ("orders", "DELIVERED", 1, False),
        ("orders", "PAID", 2, True),
        ("orders", None, 1, False),
        ("shipments", "DELIVERED", 1, True),
        ("shipments", "delivered", 1, False),
    ]


def test_previews_include_only_rows_that_need_cleaning(table):
    phones = ["1234567890", "1234567890.5", "12", "12345678901", "0.5"]
    emails = ["a@x.com", "b@x.COMpany", "c@x.org", "d@x.com", "e@x.com"]
    rows = [(i, emails[i], None, Decimal(phone)) for i, phone in enumerate(phones)]
    raw_df = table(rows, CUSTOMER_SCHEMA)
    assert collect_rows(customers.email_preview(raw_df)) == [
        (2, "c@x.org", "c@x.org.com")
    ]
    assert collect_rows(customers.phone_preview(raw_df).drop("stored_number")) == [
        (1, "fraction", 1234567890),
        (2, "too_short", 9999999999),
        (3, "too_long", 12345678901),
        (4, "no_digits", None),
    ]


def test_failed_load_preserves_existing_rows(table, database, stored, at):
    stores = table([(i, "Name") for i in range(9)], "store_id int, store_name string")
    shop.load_table(stores.limit(2), database, "stores", at("bad"))
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        shop.load_table(inject_task_failure(stores), database, "stores", at("bad"))
    assert stored("stores").count() == 2


def test_purge_is_idempotent_and_preserves_archived_rows(
    spark, table, database, stored, at
):
    items = table([(1, 1, 1, 1, 1, 9)] * 2 + [(2, 1, 1, 1, 1, None)], ITEM_SCHEMA)
    shop.load_table(items, database, "order_items", at("bad"))
    reports = [
        shop.purge_unshipped_items(spark, database, at("deleted")) for _ in range(2)
    ]
    assert reports == [
        {"rows": 3, "unshipped_rows": 1},
        {"rows": 2, "unshipped_rows": 0},
    ]
    assert collect_values(stored("order_items").select("order_id")) == [1, 1]
    assert collect_values(spark.read.parquet(at("deleted")).select("order_id")) == [2]


def test_cleaning_reports_counts_per_rule_and_is_idempotent(
    spark, table, database, stored, at
):
    rows = [
        (1, "a.b@x.COM", "Ana de Sousa", Decimal("1234567890.9")),
        (2, "cher.ry@x", "Cher", Decimal("12")),
        (3, "c@x", None, None),
    ]
    shop.load_table(table(rows, CUSTOMER_SCHEMA), database, "customers", at("bad"))
    first_report, second_report = (
        customers.clean_table(spark, database) for _ in range(2)
    )
    assert first_report == {
        "rows": 3,
        "split_full_name": 2,
        "complete_email": 2,
        "strip_phone_fraction": 1,
        "default_short_phone": 1,
        "fill_names_from_email": 1,
    }
    assert sum(second_report.values()) == second_report["rows"] == 3
    assert collect_rows(stored("customers")) == [
        (1, "a.b@x.COM", "Ana", "de Sousa", 1234567890),
        (2, "cher.ry@x.com", "cher", "ry", 9999999999),
        (3, "c@x.com", None, None, None),
    ]
    customers.alter_table(spark, database)
    assert stored("customers").filter("contact_number IS NULL").isEmpty()


def test_reload_after_cleaning_restores_documented_schema(spark, table, database, at):
    raw_df = table([(1, "a@x", "Ann Lee", None)], CUSTOMER_SCHEMA)
    shop.load_table(raw_df, database, "customers", at("bad"))
    original_columns = spark.catalog.listColumns(qualified_name(database, "customers"))
    customers.clean_table(spark, database)
    shop.load_table(raw_df, database, "customers", at("bad"))
    shop.empty_table(spark, database, "customers")
    assert (
        spark.catalog.listColumns(qualified_name(database, "customers"))
        == original_columns
    )
    assert spark.table(qualified_name(database, "customers")).isEmpty()


def test_generated_phone_numbers_are_uniform_and_preserved_on_rerun(
    spark, database, stored
):
    df = spark.range(10_000).selectExpr("id AS customer_id", "'Some Name' AS full_name")
    shop.get_or_create_shop_table(spark, database, "customers").replace(df)
    customers.alter_table(spark, database, blank_from=385)
    altered_rows = collect_rows(stored("customers"))
    assert dict(stored("customers").dtypes)["contact_number"] == "decimal(11,1)"
    assert all(
        (name is None) == (customer_id >= 385) for customer_id, name, _ in altered_rows
    )
    bucket_counts = Counter(int(phone // 10**9) for _, _, phone in altered_rows)
    assert sorted(bucket_counts) == list(range(10))
    assert all(800 <= count <= 1200 for count in bucket_counts.values())
    customers.alter_table(spark, database, blank_from=385, seed=1)
    assert collect_rows(stored("customers")) == altered_rows


def test_product_details_accept_string_or_binary_input(
    spark, odd_tables, database, stored
):
    string_df = read_table(spark, odd_tables, "shop_products")
    binary_df = string_df.withColumn(
        "product_details", col("product_details").cast("binary")
    )
    products.details_with_ratings(binary_df, database)
    assert collect_rows(stored("product_details")) == collect_rows(
        products.extract_details(string_df)
    )
    assert collect_rows(stored("product_rating")) == collect_rows(
        products.extract_ratings(string_df)
    )
