-- Per chat of the rich feed: all rows counted, highest id, date span, file path.
SELECT account_id, chat_id,
       count(*) AS message_count,
       max(id) AS max_message_id,
       min(date) AS min_date,
       max(date) AS max_date,
       'chats/' || CAST(chat_id AS VARCHAR) || '.ndjson' AS file
FROM rich_messages
GROUP BY account_id, chat_id
