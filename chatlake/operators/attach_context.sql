-- Each distinct dump message with its chat id and owning account id.
SELECT DISTINCT m.source_file, m.chat_pos, m.msg_pos, f.account_id, c.chat_id
FROM dump_messages m
LEFT JOIN export_files f USING (source_file)
LEFT JOIN chat_entries c ON c.source_file = m.source_file AND c.chat_pos = m.chat_pos
