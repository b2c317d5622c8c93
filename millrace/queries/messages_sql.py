"""DuckDB SQL equivalents of the queries in :mod:`millrace.queries.messages`."""

from millrace.queries.common_sql import decode_utf8, words

DECODED_MESSAGES_SQL = f"""
SELECT partition_no, msg_offset, {decode_utf8("msg_value")} AS value
FROM topic_messages
WHERE topic = 'stream-events'
"""

BANK_MESSAGES_SQL = f"FROM ({DECODED_MESSAGES_SQL}) WHERE value LIKE '%bank%'"

BANK_TEXTS_SQL = f"SELECT value FROM ({BANK_MESSAGES_SQL})"

MESSAGE_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS word_count
FROM (SELECT {words("value")} AS word FROM ({DECODED_MESSAGES_SQL}))
GROUP BY word
"""
