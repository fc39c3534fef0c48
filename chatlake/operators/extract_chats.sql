-- Chats of readable dumps; a missing or empty title becomes the chat id as text.
SELECT c.source_file, c.chat_pos, c.chat_id, c.chat_type AS type,
       CASE WHEN c.title IS NOT NULL AND c.title <> '' THEN c.title ELSE CAST(c.chat_id AS VARCHAR) END AS title,
       c.username
FROM chat_entries c
JOIN export_files f USING (source_file)
WHERE f.corrupt_record IS NULL
