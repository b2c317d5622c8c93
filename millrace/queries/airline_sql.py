"""DuckDB reference queries for :mod:`millrace.queries.airline`."""

from millrace.queries.common_sql import json_object, parse_unsigned_int

_WITH_MESSAGES = f"""
WITH messages AS (
    SELECT *, flight ->> '$.id' AS id, flight ->> '$.Year' AS flight_year,
           flight ->> '$.Reporting_Airline' AS carrier
    FROM (
        SELECT *, {json_object("try(decode(msg_value))")} AS flight
        FROM topic_messages WHERE topic = 'airline-topic'
    )
)"""

PUBLISHED_MESSAGES_SQL = f"""
SELECT 'airline-topic' AS topic, ({parse_unsigned_int("id", 18)})::VARCHAR AS msg_key,
       json_object('id', {parse_unsigned_int("id", 18)}, 'Year', {parse_unsigned_int("flight_year", 18)},
                   'Reporting_Airline', nullif(carrier, ''))::VARCHAR AS msg_value
FROM flights
"""

MESSAGES_PER_CARRIER_SQL = f"""{_WITH_MESSAGES}
SELECT carrier, count(*) AS message_count FROM messages GROUP BY carrier
"""

RELAYED_MESSAGES_SQL = f"""{_WITH_MESSAGES}
SELECT 'airline-sink' AS topic, id AS msg_key,
       json_merge_patch(
           '{{}}', json_object('id', id, 'Year', flight_year, 'Reporting_Airline', carrier)
       )::VARCHAR AS msg_value
FROM messages
WHERE {parse_unsigned_int("flight_year", 9)} >= 2015
"""

UNMATCHED_FLIGHTS_SQL = f"""{_WITH_MESSAGES}
SELECT id, coalesce(filed.n, 0) AS file_rows, coalesce(sent.n, 0) AS message_count,
       CASE WHEN sent.n IS NULL THEN 'missing' WHEN filed.n IS NULL THEN 'unknown'
            WHEN sent.n > filed.n THEN 'too_many' ELSE 'too_few' END AS status
FROM (SELECT id, count(*) AS n FROM flights GROUP BY id) filed
FULL JOIN (SELECT id, count(*) AS n FROM messages GROUP BY id) sent USING (id)
WHERE id IS NOT NULL AND filed.n IS DISTINCT FROM sent.n
"""

WAREHOUSE_ROWS_SQL = """
SELECT nullif(flight_year, '') AS flight_year, nullif(carrier, '') AS carrier FROM flights
"""

WAREHOUSE_COUNT_SQL = "SELECT count(*) AS row_count FROM flights"

LATEST_FLIGHTS_SQL = f"""{_WITH_MESSAGES}
SELECT try(decode(msg_key)) AS msg_key, flight_year, carrier, partition_no, msg_offset
FROM messages
WHERE try(decode(messages.msg_key)) IS NOT NULL AND (msg_value IS NULL OR flight IS NOT NULL)
QUALIFY flight IS NOT NULL AND row_number() OVER (
    PARTITION BY messages.msg_key ORDER BY msg_offset DESC, partition_no DESC) = 1
"""
