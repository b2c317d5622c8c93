"""DuckDB SQL equivalents of the queries in :mod:`millrace.queries.shop`."""

from millrace.queries.common_sql import json_number, json_object

_WITH_CUSTOMERS = r"""
WITH pieces AS (
    SELECT *,
           nullif(regexp_extract(full_name, '^([^ ]*) ', 1), '') AS split_first_name,
           nullif(regexp_replace(full_name, '^[^ ]* ', ''), '') AS split_last_name,
           nullif(regexp_extract(email_address, '^([^.@]*)\.([^@]*)@', 1), '') AS email_first_name,
           nullif(regexp_extract(email_address, '^([^.@]*)\.([^@]*)@', 2), '') AS email_last_name,
           split_first_name IS NULL OR split_last_name IS NULL AS lacks_name,
           CASE WHEN abs(contact_number) >= 1 OR contact_number = 0
                THEN trunc(contact_number)::BIGINT END AS whole_number,
           if(length(whole_number::VARCHAR) < 10, 9999999999, whole_number) AS cleaned_number
    FROM shop_customers
), cleaned AS (
    SELECT customer_id,
           email_address || if(email_address ILIKE '%.com%', '', '.com') AS email_address,
           if(lacks_name, email_first_name, split_first_name) AS first_name,
           if(lacks_name, email_last_name, split_last_name) AS last_name,
           cleaned_number AS contact_number
    FROM pieces
)"""

CLEAN_CUSTOMERS_SQL = f"{_WITH_CUSTOMERS} FROM cleaned"

CUSTOMER_QUALITY_ISSUES_SQL = rf"""{_WITH_CUSTOMERS}, staged AS (
    SELECT 'before' AS stage, customer_id, email_address, first_name, last_name,
           regexp_replace(regexp_replace(contact_number::VARCHAR, '\.0$', ''), '\b0\.', '.')
               AS phone
    FROM shop_customers
    UNION ALL
    SELECT 'after', customer_id, email_address, first_name, last_name, contact_number::VARCHAR
    FROM cleaned
)
SELECT stage, count(customer_id) AS customer_count,
       count(customer_id) FILTER (coalesce(first_name, '') = '' OR coalesce(last_name, '') = '')
           AS missing_name,
       count(*) FILTER (first_name <> '' OR last_name <> '') AS any_name,
       count(*) FILTER (email_address NOT ILIKE '%.com%') AS email_without_com,
       count(*) FILTER (phone LIKE '%.%') AS contact_with_fraction,
       count(*) FILTER (length(phone) < 10) AS contact_short,
       count(*) FILTER (length(phone) > 10) AS contact_long,
       count(customer_id) FILTER (phone IS NULL) AS contact_null
FROM (VALUES ('before'), ('after')) AS stages(stage) LEFT JOIN staged USING (stage)
GROUP BY stage
"""

PHONE_LENGTHS_SQL = f"""{_WITH_CUSTOMERS}
SELECT length(whole_number::VARCHAR)::INTEGER AS contact_length, count(*) AS customer_count,
       min(whole_number) AS min_number, max(whole_number) AS max_number
FROM pieces
GROUP BY contact_length
"""

NAME_PREVIEW_SQL = f"""{_WITH_CUSTOMERS}
SELECT customer_id, email_address, split_first_name, split_last_name, email_first_name,
       email_last_name
FROM pieces
WHERE lacks_name
"""

EMAIL_PREVIEW_SQL = """
SELECT customer_id, email_address, email_address || '.com' AS cleaned_address
FROM shop_customers
WHERE email_address NOT ILIKE '%.com%'
"""

PHONE_PREVIEW_SQL = f"""{_WITH_CUSTOMERS}
SELECT customer_id,
       CASE WHEN contact_number IS NOT NULL AND whole_number IS NULL THEN 'no_digits'
            WHEN length(whole_number::VARCHAR) < 10 THEN 'too_short'
            WHEN length(whole_number::VARCHAR) > 10 THEN 'too_long'
            WHEN whole_number <> contact_number THEN 'fraction' END AS fault,
       contact_number AS stored_number, cleaned_number
FROM pieces
WHERE fault IS NOT NULL
"""

_WITH_PRODUCTS = f"""
WITH documents AS (
    SELECT *, {json_object("product_details")} AS document FROM shop_products
), details AS (
    SELECT product_id, product_name, unit_price,
           document ->> '$.colour' AS colour_name, document ->> '$.gender' AS gender_type,
           document ->> '$.brand' AS brand, document ->> '$.description' AS description,
           if(json_type(document, '$.sizes') = 'ARRAY', document ->> '$.sizes', NULL) AS sizes
    FROM documents
), ratings AS (
    SELECT product_id, {json_number("json_extract(review, '$.rating')")} AS rating,
           review ->> '$.review' AS reviews
    FROM (SELECT product_id, unnest(json_extract(document, '$.reviews[*]')) AS review
          FROM documents)
)"""

PRODUCT_DETAILS_SQL = f"{_WITH_PRODUCTS} FROM details"

PRODUCT_RATINGS_SQL = f"{_WITH_PRODUCTS} FROM ratings"

PRODUCTS_WITH_RATINGS_SQL = (
    f"{_WITH_PRODUCTS} FROM details LEFT JOIN ratings USING (product_id)"
)

PRODUCT_SIZES_SQL = f"""{_WITH_PRODUCTS}, sizes AS (
    SELECT product_id, generate_subscripts(labels, 1)::INTEGER AS position,
           unnest(labels) AS size_label
    FROM (SELECT product_id, document ->> '$.sizes[*]' AS labels FROM documents)
)
SELECT product_id, position, size_label FROM shop_products LEFT JOIN sizes USING (product_id)
"""

BRAND_RATINGS_SQL = f"""{_WITH_PRODUCTS}
SELECT brand, count(DISTINCT product_id) AS product_count,
       product_count - count(DISTINCT product_id) FILTER (rating IS NOT NULL) AS unrated_products,
       count(rating) AS rating_count, avg(rating) AS avg_rating
FROM details LEFT JOIN ratings USING (product_id)
GROUP BY brand
"""


def _existing_or_generated_key(key_column: str, source_table: str) -> str:
    """Build a SQL expression that keeps an existing key or generates the next one in load order."""
    max_key = f"(SELECT greatest(max({key_column}), 0) FROM {source_table})"
    row_number = (
        f"row_number() OVER (PARTITION BY {key_column} IS NULL ORDER BY load_seq)"
    )
    return f"coalesce({key_column}, {max_key} + {row_number}) AS {key_column}"


_WITH_STOCK = f"""
WITH stores AS (
    SELECT * EXCLUDE (load_seq) REPLACE ({_existing_or_generated_key("store_id", "shop_stores")})
    FROM shop_stores WHERE store_name <> ''
), shipments AS (
    SELECT * EXCLUDE (load_seq) REPLACE ({_existing_or_generated_key("shipment_id", "shop_shipments")})
    FROM shop_shipments
    WHERE store_id IS NOT NULL AND customer_id IS NOT NULL
      AND delivery_address <> '' AND shipment_status <> ''
), inventory AS (
    SELECT row_number() OVER (ORDER BY load_seq) AS inventory_id, * EXCLUDE (load_seq)
    FROM shop_inventory
    WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND product_inventory IS NOT NULL
)"""

LOADED_STOCK_SQL = f"""{_WITH_STOCK}
SELECT 'stores' AS table_name, store_id AS row_key, * FROM stores
UNION ALL BY NAME
SELECT 'shipments' AS table_name, shipment_id AS row_key, * EXCLUDE (shipment_id) FROM shipments
UNION ALL BY NAME
SELECT 'inventory' AS table_name, inventory_id AS row_key, * EXCLUDE (inventory_id) FROM inventory
"""

INTEGRITY_VIOLATIONS_SQL = f"""{_WITH_STOCK}, suspects (table_name, fault, id_value) AS (
    SELECT 'stores', 'repeated_key', store_id FROM stores
    UNION ALL SELECT 'shipments', 'repeated_key', shipment_id FROM shipments
    UNION ALL SELECT 'inventory', 'repeated_key', inventory_id FROM inventory
    UNION ALL SELECT 'shipments', 'unknown_store', store_id
              FROM shipments ANTI JOIN stores USING (store_id)
    UNION ALL SELECT 'inventory', 'unknown_store', store_id
              FROM inventory ANTI JOIN stores USING (store_id)
    UNION ALL SELECT 'shipments', 'unknown_customer', customer_id
              FROM shipments ANTI JOIN shop_customers USING (customer_id)
    UNION ALL SELECT 'inventory', 'unknown_product', product_id
              FROM inventory ANTI JOIN shop_products USING (product_id)
)
SELECT table_name, fault, id_value, count(*) AS row_count
FROM suspects
GROUP BY table_name, fault, id_value
HAVING fault <> 'repeated_key' OR count(*) > 1
"""

STORE_STOCK_SQL = f"""{_WITH_STOCK}, names AS (
    SELECT store_id, min(store_name) AS store_name FROM stores GROUP BY store_id
), stock AS (
    SELECT store_id, product_id, sum(product_inventory)::BIGINT AS units FROM inventory GROUP BY ALL
)
SELECT names.store_id, store_name,
       count(*) FILTER (units > 0) AS products_in_stock,
       count(*) FILTER (units <= 0) AS products_sold_out,
       coalesce(sum(units) FILTER (units > 0), 0)::BIGINT AS units_in_stock,
       coalesce(sum(units * unit_price) FILTER (units > 0), 0)::DECIMAL(38, 2) AS stock_value,
       coalesce(sum(units) FILTER (units > 0 AND unit_price IS NULL), 0)::BIGINT AS unpriced_units,
       (SELECT count(*) FROM shipments
        WHERE shipments.store_id = names.store_id
          AND shipment_status IN ('CREATED', 'SHIPPED', 'IN-TRANSIT')) AS open_shipments
FROM names
LEFT JOIN stock ON stock.store_id = names.store_id
LEFT JOIN shop_products USING (product_id)
GROUP BY names.store_id, store_name
"""
