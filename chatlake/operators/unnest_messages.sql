-- Raw messages of readable dumps with account and chat ids, repeats kept.
SELECT m.source_file, f.account_id, c.chat_id, m.chat_pos, m.msg_pos, m.raw
FROM dump_messages m
JOIN export_files f ON f.source_file = m.source_file AND f.corrupt_record IS NULL
LEFT JOIN chat_entries c ON c.source_file = m.source_file AND c.chat_pos = m.chat_pos
