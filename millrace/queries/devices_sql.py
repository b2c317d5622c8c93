"""DuckDB reference queries for the exact results of :mod:`millrace.queries.devices`."""

from millrace.queries.common_sql import to_utc_timestamp

_WITH_READINGS = f"""
WITH readings AS (
    SELECT *, time_bucket(INTERVAL 5 SECOND, ts) AS window_start,
           window_start + INTERVAL 5 SECOND AS window_end,
           time_bucket(INTERVAL 1 SECOND, ts) AS whole_second,
           window_end <= max(ts) OVER () - INTERVAL 5 SECOND AS in_closed_window,
           whole_second <= max(ts) OVER () - INTERVAL 5 SECOND AS in_closed_second
    FROM (SELECT * REPLACE ({to_utc_timestamp("ts")} AS ts) FROM iot_readings WHERE ts IS NOT NULL)
), averages AS (
    SELECT device_id, window_start, window_end, avg(temperature) AS avg_temperature
    FROM readings WHERE in_closed_window GROUP BY ALL
)"""

_START_TIME = "strftime(window_start, '%Y-%m-%d %H:%M:%S') AS start_time"

WINDOW_COUNTS_SQL = f"""{_WITH_READINGS}
SELECT device_id, window_start, window_end, count(*) AS reading_count
FROM readings
GROUP BY ALL
ORDER BY window_start, device_id NULLS FIRST
"""

PARTIAL_COUNTS_SQL = f"""{_WITH_READINGS}
SELECT device_id, window_start, window_end, count(*) AS reading_count
FROM readings
WHERE in_closed_second
GROUP BY device_id, window_start, window_end, whole_second
"""

WINDOW_AVERAGES_SQL = f"{_WITH_READINGS} FROM averages"

PARTIAL_AVERAGES_SQL = f"""{_WITH_READINGS}
SELECT device_id, window_start, window_end, avg(round(temperature)) AS avg_temperature
FROM readings
WHERE in_closed_second
GROUP BY device_id, window_start, window_end, whole_second
"""

DASHBOARD_SQL = f"""{_WITH_READINGS}
SELECT device_id, {_START_TIME}, strftime(window_end, '%Y-%m-%d %H:%M:%S') AS end_time,
       avg_temperature
FROM averages
ORDER BY start_time, device_id NULLS FIRST
"""

DEVICE_SERIES_SQL = f"""{_WITH_READINGS}
SELECT {_START_TIME}, avg_temperature FROM averages WHERE device_id = 'device_3' ORDER BY 1
"""

DEVICE_PIVOT_SQL = f"""{_WITH_READINGS}
SELECT {_START_TIME},
       max(avg_temperature) FILTER (device_id = 'device_1') AS device_1,
       max(avg_temperature) FILTER (device_id = 'device_2') AS device_2,
       max(avg_temperature) FILTER (device_id = 'device_3') AS device_3,
       max(avg_temperature) FILTER (device_id = 'device_4') AS device_4
FROM averages
WHERE device_id IN ('device_1', 'device_2', 'device_3', 'device_4')
GROUP BY start_time
ORDER BY start_time
"""

ON_TIME_WINDOWS_SQL = f"""{_WITH_READINGS}, thresholds AS (
    SELECT delivery,
           max(max(ts)) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 5 SECOND AS threshold
    FROM readings GROUP BY delivery
)
SELECT device_id, window_start, window_end, count(*) AS reading_count,
       avg(temperature) AS avg_temperature
FROM readings JOIN thresholds USING (delivery)
WHERE in_closed_window AND (threshold IS NULL OR window_end > threshold)
GROUP BY ALL
"""

DELIVERY_COUNTS_SQL = f"""
WITH readings AS (
    SELECT delivery, {to_utc_timestamp("ts")} AS ts FROM iot_readings
), thresholds AS (
    SELECT delivery,
           max(max(ts)) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 5 SECOND AS threshold
    FROM readings GROUP BY delivery
)
SELECT delivery, count(*) AS rows_read, count(*) - count(ts) AS rows_without_time,
       count(*) FILTER (time_bucket(INTERVAL 5 SECOND, ts) + INTERVAL 5 SECOND <= threshold)
           AS rows_late,
       count(ts) - rows_late AS rows_kept
FROM readings JOIN thresholds USING (delivery)
GROUP BY delivery
"""

DISTINCT_READINGS_SQL = f"""{_WITH_READINGS}
SELECT device_id, device_model_id, building_area_id, temperature, ts,
       min(delivery) AS first_delivery
FROM readings
WHERE device_id IS NOT NULL
GROUP BY ALL
"""

DEVICE_SESSIONS_SQL = f"""{_WITH_READINGS}, gaps AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY device_id ORDER BY ts) + INTERVAL 60 SECOND AS gap
    FROM readings WHERE device_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap) OVER (PARTITION BY device_id ORDER BY ts) AS session FROM gaps
)
SELECT device_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS reading_count,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM numbered
GROUP BY device_id, session
"""
