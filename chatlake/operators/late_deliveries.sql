-- Messages older than some message delivered before them in the same chat.
WITH d AS (
  SELECT DISTINCT account_id, chat_id, source_file, msg_pos, id, date
  FROM rich_messages WHERE date IS NOT NULL
), w AS (
  SELECT *, max(date) OVER (PARTITION BY account_id, chat_id ORDER BY source_file, msg_pos
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_max
  FROM d
)
SELECT account_id, chat_id, source_file, msg_pos, id, date, before_max - date AS lag_seconds
FROM w WHERE date < before_max
