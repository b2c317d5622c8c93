"""DuckDB SQL equivalents of the queries in :mod:`millrace.queries.fx`."""

from millrace.queries.common_sql import (
    json_number,
    json_object,
    json_string,
    to_utc_timestamp,
)

# Defines the CTEs `snapshots` (every fetch) and `rates` (the rebased rates).
WITH_RATES = f"""
WITH answers AS (
    SELECT run_date, {to_utc_timestamp("fetched_at")} AS fetched_at, {json_object("body")} AS answer
    FROM fx_snapshots
), rate_members AS (
    SELECT run_date, fetched_at, arg_max(member.value, member.id) AS listed
    FROM answers, json_each(answer) AS member
    WHERE member.key = 'rates'
    GROUP BY ALL
), quotes AS (
    SELECT run_date, fetched_at, member.key AS currency, {json_number("member.value")} AS quote
    FROM rate_members, json_each(listed) AS member
    WHERE json_type(listed) = 'OBJECT'
    QUALIFY member.id = max(member.id) OVER (PARTITION BY run_date, fetched_at, member.key)
), snapshots AS (
    SELECT answers.*, base.quote AS sgd_per_usd
    FROM answers
    LEFT JOIN (FROM quotes WHERE currency = 'SGD' AND quote > 0) base USING (run_date, fetched_at)
), rates AS (
    SELECT run_date, fetched_at, currency, quote, sgd_per_usd, quote / sgd_per_usd AS rate
    FROM quotes JOIN snapshots USING (run_date, fetched_at)
    WHERE quote IS NOT NULL AND sgd_per_usd IS NOT NULL
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY run_date)
)"""

_AUDIT_AND_PARTITION_COLUMNS = """strftime(fetched_at, '%Y-%m-%d %H:%M:%S') AS updated_at,
       strftime(run_date, '%Y') AS year, strftime(run_date, '%m') AS month"""

REBASED_RATES_SQL = f"""{WITH_RATES}
SELECT run_date::VARCHAR AS run_date, currency AS target_currency, rate AS rates_base_sgd,
       quote AS rates_base_usd, {_AUDIT_AND_PARTITION_COLUMNS}
FROM rates
"""

RATE_HISTORY_SQL = f"""{WITH_RATES}, runs AS (
    SELECT run_date, min(run_no) AS first_run, max(run_no) AS last_run
    FROM (
        SELECT run_date, CASE WHEN fetched_at < '2016-01-01' THEN 1
                              WHEN fetched_at < '2016-10-01' THEN 2 ELSE 3 END AS run_no
        FROM snapshots WHERE sgd_per_usd IS NOT NULL
    )
    GROUP BY run_date
)
SELECT run_date::VARCHAR AS run_date, count(*) AS currency_count, sgd_per_usd,
       strftime(fetched_at, '%Y-%m-%d %H:%M:%S') AS updated_at, first_run, last_run
FROM rates JOIN runs USING (run_date)
GROUP BY ALL
"""

FAILED_FETCHES_SQL = f"""{WITH_RATES}
SELECT run_date::VARCHAR AS run_date,
       CASE WHEN answer IS NULL THEN 'unreadable'
            WHEN (answer -> '$.error')::VARCHAR = 'true' THEN 'service_error'
            ELSE 'no_sgd_rate' END AS reason,
       CASE WHEN json_type(answer, '$.error') = 'BOOLEAN'
            THEN (answer ->> '$.error')::BOOLEAN END AS error,
       CASE WHEN json_type(answer, '$.status') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(answer ->> '$.status' AS INTEGER) END AS status,
       {json_string("answer", "message")} AS message,
       {json_string("answer", "description")} AS description,
       {_AUDIT_AND_PARTITION_COLUMNS}
FROM snapshots
WHERE sgd_per_usd IS NULL
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY run_date)
"""
