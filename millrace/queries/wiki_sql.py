"""DuckDB SQL equivalents of the exact queries in :mod:`millrace.queries.wiki`."""

HUMAN_US_EDITS_SQL = (
    "FROM wiki_edits WHERE NOT is_robot AND country_name = 'United States'"
)

CHANNEL_COUNTS_SQL = (
    "SELECT channel, count(*) AS edit_count FROM wiki_edits GROUP BY channel"
)

TOP_CHANNELS_SQL = f"""
SELECT row_number() OVER (ORDER BY edit_count DESC, channel NULLS LAST)::INTEGER AS position, *
FROM ({CHANNEL_COUNTS_SQL})
ORDER BY position
LIMIT 10
"""

HOURLY_ACTIVITY_SQL = r"""
SELECT channel,
       CASE WHEN edit_time SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z'
             AND edit_time >= '0001'
            THEN try_strptime(edit_time[:13], '%Y-%m-%dT%H') END AS edit_hour,
       count(*) AS edit_count,
       count(*) FILTER (is_robot) AS robot_edits,
       count(*) FILTER (NOT is_robot) AS human_edits,
       count(*) FILTER (NOT is_robot AND country_name = 'United States') AS human_us_edits,
       coalesce(sum(added), 0)::BIGINT AS added,
       coalesce(sum(deleted), 0)::BIGINT AS deleted
FROM wiki_edits
GROUP BY channel, edit_hour
"""
