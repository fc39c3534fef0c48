-- Per chat and event type (tag without prefix in snake case): count, first and last date.
WITH d AS (
  SELECT DISTINCT ON (source_file, chat_id, msg_pos) account_id, chat_id, date, action.tag AS tag
  FROM rich_messages WHERE action IS NOT NULL
), t AS (
  SELECT *, regexp_replace(tag, '^MessageAction', '') AS bare FROM d
)
SELECT account_id, chat_id,
       CASE WHEN tag IS NULL OR bare = '' THEN 'unknown'
            WHEN bare = 'ChatJoinedByLink' THEN 'chat_joined'
            ELSE lower(substr(bare, 1, 1) || regexp_replace(substr(bare, 2), '([A-Z])', '_\1', 'g')) END AS type,
       count(*) AS events, min(date) AS first_date, max(date) AS last_date
FROM t
GROUP BY 1, 2, 3
