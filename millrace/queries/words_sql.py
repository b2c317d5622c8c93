"""DuckDB SQL equivalents of the exact queries in :mod:`millrace.queries.words`."""

from millrace.queries.common_sql import words

WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS word_count
FROM (SELECT {words("text")} AS word FROM documents)
GROUP BY word
"""
