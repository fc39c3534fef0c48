-- Every dump file with owner, readability, chat and message counts.
SELECT f.source_file, f.account_id, f.corrupt_record IS NULL AS readable,
       CAST(coalesce(c.n, 0) AS BIGINT) AS chat_count,
       CAST(coalesce(m.n, 0) AS BIGINT) AS message_count
FROM export_files f
LEFT JOIN (SELECT source_file, count(*) AS n FROM chat_entries GROUP BY source_file) c USING (source_file)
LEFT JOIN (SELECT source_file, count(*) AS n FROM dump_messages GROUP BY source_file) m USING (source_file)
