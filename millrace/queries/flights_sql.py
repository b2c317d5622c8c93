"""DuckDB SQL equivalents of the file-independent queries in :mod:`millrace.queries.flights`."""

from millrace.queries.common_sql import parse_unsigned_int

STORED_FLIGHTS_SQL = r"""SELECT nullif(COLUMNS(*), '') AS "\0" FROM flights"""

PARTITION_COUNTS_SQL = f"""
SELECT flight_year, carrier, count(*) AS flight_count FROM ({STORED_FLIGHTS_SQL}) GROUP BY ALL
"""

FLIGHTS_OF_2015_SQL = f"""
SELECT id, flight_year, carrier FROM ({STORED_FLIGHTS_SQL}) WHERE flight_year = '2015'
"""

CARRIER_COUNTS_SQL = f"""
SELECT carrier, count(*) AS flat_count, count(*) AS folder_count
FROM ({STORED_FLIGHTS_SQL})
GROUP BY carrier
"""

CARRIER_TOTALS_SQL = f"""
SELECT carrier, count(*) AS total_flights
FROM ({STORED_FLIGHTS_SQL})
WHERE {parse_unsigned_int("flight_year", 9)} >= 2005
GROUP BY carrier
ORDER BY carrier NULLS FIRST
"""

PUNCTUALITY_SQL = f"""
WITH typed AS (
    SELECT {parse_unsigned_int("flight_year", 9)}::INTEGER AS year, nullif(carrier, '') AS carrier,
           coalesce(trim(cancelled, ' ') = '1', false) AS is_cancelled,
           if(NOT is_cancelled AND trim(arr_delay, ' ') SIMILAR TO '-?[0-9]{{1,9}}',
              try_cast(arr_delay AS INTEGER), NULL) AS delay
    FROM flights
)
SELECT year, carrier, count(*) AS flight_count, count(*) FILTER (is_cancelled) AS cancelled_count,
       count(delay) AS arrived_count, avg(delay) AS avg_delay,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay NULLS LAST)[(9 * count(delay) + 9) // 10] AS p90_delay
FROM typed
WHERE year IS NOT NULL
GROUP BY year, carrier
"""

COLUMN_PROFILE_SQL = f"""
WITH names AS (
    SELECT unnest(list(column_name)) AS column_name,
           generate_subscripts(list(column_name), 1)::INTEGER AS position
    FROM (DESCRIBE flights)
), groups AS (
    SELECT name AS column_name, count(*) AS size
    FROM (UNPIVOT ({STORED_FLIGHTS_SQL}) ON COLUMNS(*))
    GROUP BY name, value
)
SELECT column_name, position, (SELECT count(*) FROM flights) AS row_count,
       (SELECT count(*) FROM flights) - coalesce(sum(size), 0)::BIGINT AS missing_count,
       count(size) AS distinct_count, coalesce(max(size), 0) AS largest_group
FROM names LEFT JOIN groups USING (column_name)
GROUP BY column_name, position
"""
