"""DuckDB SQL equivalents of the exact queries in :mod:`millrace.queries.directory`."""

from millrace.queries.common_sql import json_number, json_object, json_string

_WITH_DIRECTORY = rf"""
WITH RECURSIVE lines AS (
    SELECT *, {json_string("business", "business_id")} AS business_id,
           {json_string("business", "categories")} AS categories
    FROM (SELECT *, {json_object("json_line")} AS business FROM business_lines)
), listings AS (
    FROM (SELECT business_id, dump_no, trim(unnest(string_split(categories, ',')), ' ') AS category
          FROM lines)
    WHERE category <> ''
), dimension AS (
    SELECT row_number() OVER (ORDER BY category)::INTEGER AS category_id, category
    FROM listings GROUP BY category
), memberships AS (
    SELECT DISTINCT business_id, category FROM listings WHERE business_id IS NOT NULL
), dated AS (
    SELECT *, if(stars BETWEEN 1 AND 5, stars, NULL) AS valid_stars,
           CASE WHEN review_date[:10] SIMILAR TO '\d{{4}}-\d\d-\d\d' AND review_date >= '0001'
                THEN try_cast(review_date[:10] AS DATE) END AS review_day
    FROM reviews
)"""

JSON_FIELD_TYPES_SQL = f"""{_WITH_DIRECTORY}, members AS (
    SELECT entry.key AS path, entry.value FROM lines, json_each(business) AS entry
    UNION
    SELECT members.path || '.' || entry.key, entry.value
    FROM members, json_each(members.value) AS entry
    WHERE json_type(members.value) = 'OBJECT'
), kinds AS (
    SELECT path,
           CASE json_type(value)
               WHEN 'NULL' THEN NULL WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
               WHEN 'OBJECT' THEN 'struct' WHEN 'ARRAY' THEN 'array' WHEN 'DOUBLE' THEN 'double'
               WHEN 'BIGINT' THEN 'bigint'
               WHEN 'UBIGINT' THEN if(try_cast(value AS BIGINT) IS NULL, 'double', 'bigint')
           END AS kind
    FROM members
), typed AS (
    SELECT path, CASE WHEN count(DISTINCT kind) = 1 THEN max(kind)
                      WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
                      ELSE 'string' END AS data_type
    FROM kinds GROUP BY path
)
FROM typed
WHERE NOT EXISTS (
    FROM typed above
    WHERE above.data_type <> 'struct' AND starts_with(typed.path, above.path || '.')
)
"""

CURRENT_BUSINESSES_SQL = f"""{_WITH_DIRECTORY}
SELECT business_id, {json_string("business", "name")} AS business_name,
       {json_string("business", "city")} AS city, categories,
       {json_number("json_extract(business, '$.latitude')")} AS latitude,
       {json_number("json_extract(business, '$.longitude')")} AS longitude,
       min(dump_no) OVER (PARTITION BY business_id) AS first_dump_no, dump_no AS last_dump_no
FROM lines
WHERE business_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY dump_no DESC, json_line DESC) = 1
"""

CATEGORY_DIMENSION_SQL = f"{_WITH_DIRECTORY} FROM dimension"

CATEGORY_BRIDGE_SQL = f"""{_WITH_DIRECTORY}
SELECT business_id, category_id FROM listings JOIN dimension USING (category)
"""

UNTRIMMED_LISTINGS_SQL = f"""{_WITH_DIRECTORY}
SELECT business_id, dense_rank() OVER (ORDER BY category)::INTEGER AS category_id, category
FROM (SELECT business_id, unnest(string_split(categories, ',')) AS category FROM lines)
"""

EXTENDED_DIMENSION_SQL = f"""{_WITH_DIRECTORY}
SELECT row_number() OVER (ORDER BY min(dump_no), category)::INTEGER AS category_id, category,
       min(dump_no) AS first_dump_no
FROM listings
GROUP BY category
"""

MONTHLY_RATINGS_SQL = f"""{_WITH_DIRECTORY}
SELECT category, year(review_day)::INTEGER AS year, month(review_day)::INTEGER AS month,
       count(*) AS review_count, count(DISTINCT business_id) AS business_count,
       avg(valid_stars) AS avg_stars
FROM memberships JOIN dated USING (business_id)
WHERE review_day IS NOT NULL
GROUP BY ALL
"""

TOP_BUSINESSES_SQL = f"""{_WITH_DIRECTORY}
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, business_id)::INTEGER
           AS position,
       business_id, count(*) AS review_count, avg(valid_stars) AS avg_stars
FROM memberships JOIN dated USING (business_id)
GROUP BY category, business_id
QUALIFY position <= 5
"""

CATEGORY_FAMILIES_SQL = f"""{_WITH_DIRECTORY}, sized AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS business_count FROM memberships
), links AS (
    SELECT one.category, other.category AS partner
    FROM sized one JOIN sized other USING (business_id)
    GROUP BY one.category, other.category, one.business_count, other.business_count
    HAVING count(*) >= 2 AND count(*) * 20 >= one.business_count + other.business_count - count(*)
), reached AS (
    SELECT category, business_count, category AS relative FROM sized
    UNION
    SELECT reached.category, business_count, partner
    FROM reached JOIN links ON links.category = reached.relative
)
SELECT category, min(relative) AS family,
       count(*) OVER (PARTITION BY min(relative)) AS family_size, business_count
FROM reached
GROUP BY category, business_count
"""

REVIEW_CALENDAR_SQL = f"""{_WITH_DIRECTORY}
SELECT * EXCLUDE (valid_stars, review_day),
       year(review_day)::INTEGER AS year, month(review_day)::INTEGER AS month,
       day(review_day)::INTEGER AS day, monthname(review_day) AS monthname,
       dayname(review_day) AS dayofweek, week(review_day)::INTEGER AS weekofyear
FROM dated
"""

WEEKDAY_COUNTS_SQL = f"""{_WITH_DIRECTORY}
SELECT isoyear(review_day)::INTEGER AS week_year, week(review_day)::INTEGER AS weekofyear,
       count(*) FILTER (isodow(review_day) = 1) AS monday,
       count(*) FILTER (isodow(review_day) = 2) AS tuesday,
       count(*) FILTER (isodow(review_day) = 3) AS wednesday,
       count(*) FILTER (isodow(review_day) = 4) AS thursday,
       count(*) FILTER (isodow(review_day) = 5) AS friday,
       count(*) FILTER (isodow(review_day) = 6) AS saturday,
       count(*) FILTER (isodow(review_day) = 7) AS sunday,
       count(*) AS review_count
FROM dated
WHERE review_day IS NOT NULL
GROUP BY ALL
"""

_BIAS_ITERATION_CTES = "".join(f""", businesses_{iteration} AS MATERIALIZED (
    SELECT business_id, sum(stars - mean - bias) / (count(*) + 5) AS bias
    FROM rated JOIN users_{iteration - 1} USING (user_id) GROUP BY business_id
), users_{iteration} AS MATERIALIZED (
    SELECT user_id, sum(stars - mean - bias) / (count(*) + 5) AS bias
    FROM rated JOIN businesses_{iteration} USING (business_id) GROUP BY user_id
)""" for iteration in range(1, 11))

ADJUSTED_RATINGS_SQL = f"""
WITH rated AS MATERIALIZED (
    SELECT user_id, business_id, stars, avg(stars) OVER () AS mean
    FROM reviews
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars BETWEEN 1 AND 5
), users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM rated){_BIAS_ITERATION_CTES}
SELECT business_id, count(*) AS review_count, avg(stars) AS avg_stars,
       any_value(mean + bias) AS adjusted_stars
FROM rated JOIN businesses_10 USING (business_id)
GROUP BY business_id
"""
