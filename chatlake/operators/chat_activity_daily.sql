-- Messages, distinct senders and service events per chat and UTC day.
WITH d AS (
  SELECT DISTINCT ON (source_file, chat_id, msg_pos) account_id, chat_id, date, sender, action
  FROM rich_messages WHERE date IS NOT NULL
)
SELECT account_id, chat_id,
       DATE '1970-01-01' + CAST(floor(date / 86400) AS INTEGER) AS day,
       count(*) AS messages,
       count(DISTINCT sender.id) AS senders,
       CAST(sum(CASE WHEN action IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS service
FROM d
GROUP BY 1, 2, 3
