"""DuckDB reference queries for :mod:`millrace.queries.bank`."""

from millrace.queries.fx_sql import WITH_RATES


def _parse_amount(column: str) -> str:
    cleaned = f"replace(trim({column}, ' '), ',', '')"
    is_amount = rf"{cleaned} SIMILAR TO '-?[0-9]{{1,15}}(\.[0-9]{{1,2}})?'"
    return f"if({is_amount}, try_cast({cleaned} AS DECIMAL(17, 2)), NULL)"


_WITH_TRANSACTIONS = f"""{WITH_RATES}, parsed AS (
    SELECT *,
           CASE WHEN trim(value_date, ' ') SIMILAR TO '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{2}}'
                THEN try_strptime(regexp_replace(trim(value_date, ' '), '(..)$', '20\\1'),
                                  '%d-%b-%Y')::DATE END AS day,
           nullif(trim(withdrawal_currency, ' '), '') AS out_code,
           nullif(trim(deposit_currency, ' '), '') AS in_code,
           {_parse_amount("withdrawal_amt")} AS out_amount,
           {_parse_amount("deposit_amt")} AS in_amount
    FROM bank_txns
), txns AS (
    SELECT parsed.*, outgoing.rate AS out_rate, incoming.rate AS in_rate
    FROM parsed
    LEFT JOIN rates outgoing ON outgoing.run_date = day AND outgoing.currency = out_code
    LEFT JOIN rates incoming ON incoming.run_date = day AND incoming.currency = in_code
), sides AS (
    FROM (SELECT account_no, day, out_code AS currency, -out_amount AS net FROM parsed
          UNION ALL SELECT account_no, day, in_code, in_amount FROM parsed)
    WHERE day IS NOT NULL AND currency IS NOT NULL
)"""

INGESTED_STATEMENT_SQL = r"""SELECT nullif(COLUMNS(*), '') AS "\0" FROM bank_txns"""

LEDGER_SQL = f"""{_WITH_TRANSACTIONS}
SELECT txn_ref, account_no, details, day::VARCHAR AS value_date,
       CASE WHEN out_code IS NOT NULL THEN withdrawal_currency END AS withdrawal_currency,
       withdrawal_amt, deposit_currency, deposit_amt,
       out_rate AS withdrawal_sgd, in_rate AS deposit_sgd,
       in_rate * in_amount AS deposit_sgd_amt, out_rate * out_amount AS withdrawal_sgd_amt
FROM txns
"""

CURRENCY_SIDES_SQL = """
SELECT if(withdrawal_currency IS NULL, 'without_currency', 'with_currency') AS side, *
FROM (
    SELECT * REPLACE (
        if(trim(withdrawal_currency, ' ') = '', NULL, withdrawal_currency) AS withdrawal_currency)
    FROM bank_txns
)
"""

QUARANTINED_TRANSACTIONS_SQL = f"""{_WITH_TRANSACTIONS}
SELECT CASE WHEN day IS NULL THEN 'bad_date'
            WHEN NOT pays AND NOT receives THEN 'no_amount'
            WHEN pays AND out_amount IS NULL OR receives AND in_amount IS NULL THEN 'bad_amount'
            WHEN pays AND out_code IS NULL OR receives AND in_code IS NULL THEN 'no_currency'
            WHEN pays AND coalesce(out_rate, 0) <= 0 OR receives AND coalesce(in_rate, 0) <= 0
            THEN 'no_rate' END AS reason,
       txn_ref, account_no, details, value_date,
       withdrawal_currency, withdrawal_amt, deposit_currency, deposit_amt
FROM (
    SELECT *, coalesce(trim(withdrawal_amt, ' '), '') <> '' AS pays,
           coalesce(trim(deposit_amt, ' '), '') <> '' AS receives
    FROM txns
)
WHERE reason IS NOT NULL
"""

DATES_TO_BACKFILL_SQL = f"""{_WITH_TRANSACTIONS}
SELECT day AS run_date, count(*) AS txn_count,
       (SELECT count(*) FROM snapshots WHERE snapshots.run_date = day) AS failed_fetches
FROM parsed
WHERE day IS NOT NULL AND day NOT IN (SELECT run_date FROM rates)
GROUP BY day
"""

MONTHLY_TOTALS_SQL = f"""{_WITH_TRANSACTIONS}
SELECT account_no, strftime(day, '%Y-%m') AS month, count(*) AS txn_count,
       coalesce(sum(out_amount / out_rate) FILTER (out_rate > 0), 0) AS withdrawals_sgd,
       coalesce(sum(in_amount / in_rate) FILTER (in_rate > 0), 0) AS deposits_sgd,
       count(out_amount) FILTER (coalesce(out_rate, 0) <= 0)
           + count(in_amount) FILTER (coalesce(in_rate, 0) <= 0) AS unconverted_count
FROM txns
WHERE day IS NOT NULL
GROUP BY ALL
"""

LAST_KNOWN_RATES_SQL = f"""{_WITH_TRANSACTIONS}
SELECT day AS value_date, uses.currency, use_count, run_date AS rate_date, rate AS rates_base_sgd,
       (day - run_date)::INTEGER AS rate_age_days
FROM (SELECT day, currency, count(*) AS use_count FROM sides GROUP BY ALL) uses
ASOF LEFT JOIN (FROM rates WHERE rate > 0) known
    ON uses.currency = known.currency AND day >= run_date
"""

DAILY_TOTALS_SQL = f"""{_WITH_TRANSACTIONS}
SELECT day AS value_date, sides.currency, count(*) AS entry_count,
       sum(net)::DECIMAL(28, 2) AS net_amount, sum(net) / max(rate) AS net_sgd
FROM sides LEFT JOIN rates ON run_date = day AND rates.currency = sides.currency AND rate > 0
WHERE net IS NOT NULL
GROUP BY day, sides.currency
"""

ACCOUNT_BALANCES_SQL = f"""{_WITH_TRANSACTIONS}
SELECT account_no, currency, day AS value_date, sum(net)::DECIMAL(28, 2) AS net_amount,
       (sum(sum(net)) OVER (PARTITION BY account_no, currency ORDER BY day))::DECIMAL(28, 2)
           AS balance
FROM sides
WHERE net IS NOT NULL
GROUP BY account_no, currency, day
"""
