-- Input-order numbering of each chat's rows: source file as text, then position.
SELECT account_id, chat_id,
       row_number() OVER (PARTITION BY account_id, chat_id ORDER BY source_file, msg_pos) - 1 AS seq,
       source_file, msg_pos, id, date
FROM rich_messages
