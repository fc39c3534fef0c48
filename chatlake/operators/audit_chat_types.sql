-- Chats whose type is missing or not exactly one of the five allowed.
SELECT source_file, chat_pos, chat_id, chat_type
FROM chat_entries
WHERE chat_type IS NULL OR chat_type NOT IN ('private', 'group', 'supergroup', 'channel', 'self')
