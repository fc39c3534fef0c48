-- Per chat and emoji: summed counts and distinct messages reacted to.
WITH d AS (
  SELECT DISTINCT ON (source_file, chat_id, msg_pos) account_id, chat_id, source_file, msg_pos, reactions
  FROM rich_messages
), e AS (
  SELECT account_id, chat_id, source_file, msg_pos, unnest(reactions.results) AS r FROM d
)
SELECT account_id, chat_id,
       coalesce(r.reaction.emoticon, CAST(r.reaction.document_id AS VARCHAR), '') AS emoji,
       CAST(sum(coalesce(r.count, 0)) AS BIGINT) AS total,
       count(DISTINCT source_file || '|' || CAST(msg_pos AS VARCHAR)) AS messages
FROM e
GROUP BY 1, 2, 3
