"""Schemas for the shop's tables: column types, nullability and comments."""

from dataclasses import dataclass

from pyspark.sql.types import StructType

# Allowed order and shipment status values.
ORDER_STATUSES = ("OPEN", "PAID", "SHIPPED", "COMPLETE", "CANCELLED", "REFUNDED")
SHIPMENT_STATUSES = ("CREATED", "SHIPPED", "IN-TRANSIT", "DELIVERED")


@dataclass(frozen=True)
class ShopTableSpec:
    """A table's comment and column DDL. ``identity`` names the key column a load can generate."""

    comment: str
    columns: str
    identity: str | None = None

    def schema(self) -> StructType:
        """Parse the DDL into a schema with column comments; required columns are non-nullable."""
        return StructType.fromDDL(self.columns)


SHOP_TABLES = {
    "customers": ShopTableSpec(
        "One row per customer account",
        """
        customer_id bigint NOT NULL COMMENT 'Key of the customer',
        email_address string NOT NULL COMMENT 'Sign-in and contact address',
        full_name string COMMENT 'Name as entered; cleaning splits and removes it',
        first_name string COMMENT 'Given name',
        last_name string COMMENT 'Family name',
        contact_number decimal(14,1) COMMENT 'Phone number, stored as a number'
        """,
        identity="customer_id",
    ),
    "stores": ShopTableSpec(
        "One row per outlet, on the street or on the web",
        """
        store_id bigint NOT NULL COMMENT 'Key of the store',
        store_name string NOT NULL COMMENT 'Display name',
        web_address string COMMENT 'Home page, for a web shop',
        physical_address string COMMENT 'Street address, for a walk-in shop',
        latitude double COMMENT 'Degrees north',
        longitude double COMMENT 'Degrees east'
        """,
        identity="store_id",
    ),
    "products": ShopTableSpec(
        "One row per article on sale",
        """
        product_id bigint NOT NULL COMMENT 'Key of the product',
        product_name string NOT NULL COMMENT 'Display name',
        unit_price decimal(10,2) COMMENT 'List price per piece',
        product_details string COMMENT 'JSON document with attributes, sizes and reviews'
        """,
        identity="product_id",
    ),
    "orders": ShopTableSpec(
        "One row per purchase",
        f"""
        order_id bigint NOT NULL COMMENT 'Key of the order',
        order_datetime timestamp_ntz NOT NULL COMMENT 'Local time of the purchase',
        customer_id bigint NOT NULL COMMENT 'The buyer, in customers',
        order_status string NOT NULL COMMENT 'One of {", ".join(ORDER_STATUSES)}',
        store_id bigint COMMENT 'The seller, in stores, where the order feed names one'
        """,
        identity="order_id",
    ),
    "shipments": ShopTableSpec(
        "One row per parcel",
        f"""
        shipment_id bigint NOT NULL COMMENT 'Key of the shipment',
        store_id bigint NOT NULL COMMENT 'The sender, in stores',
        customer_id bigint NOT NULL COMMENT 'The recipient, in customers',
        delivery_address string NOT NULL COMMENT 'Address on the label',
        shipment_status string NOT NULL COMMENT 'One of {", ".join(SHIPMENT_STATUSES)}'
        """,
        identity="shipment_id",
    ),
    "order_items": ShopTableSpec(
        "One row per line of an order",
        """
        order_id bigint NOT NULL COMMENT 'The purchase, in orders',
        line_item_id int NOT NULL COMMENT 'Place of the line in its order, from 1',
        product_id bigint NOT NULL COMMENT 'The article, in products',
        unit_price double NOT NULL COMMENT 'Price charged per piece',
        quantity double NOT NULL COMMENT 'Pieces bought',
        shipment_id bigint COMMENT 'The parcel, in shipments, once there is one'
        """,
    ),
    "inventory": ShopTableSpec(
        "One row per store and article that it stocks",
        """
        inventory_id bigint NOT NULL COMMENT 'Key of the stock record',
        store_id bigint NOT NULL COMMENT 'The holder, in stores',
        product_id bigint NOT NULL COMMENT 'The article, in products',
        product_inventory int NOT NULL COMMENT 'Pieces on hand'
        """,
        identity="inventory_id",
    ),
}
