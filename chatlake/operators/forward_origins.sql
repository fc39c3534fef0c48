-- Forwarded messages: original author name (or Unknown), first present id, original date.
SELECT DISTINCT ON (source_file, chat_id, msg_pos)
       source_file, chat_id, msg_pos,
       coalesce(nullif(fwd_from.from_name, ''), 'Unknown') AS from_name,
       coalesce(fwd_from.from_id.user_id, fwd_from.from_id.channel_id, fwd_from.from_id.chat_id) AS from_id,
       fwd_from.date AS date
FROM rich_messages
WHERE fwd_from IS NOT NULL
