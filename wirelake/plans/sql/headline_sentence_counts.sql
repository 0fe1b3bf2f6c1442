-- Sentence counts (from a letter or digit up to the next terminator) of each headline article.
WITH a AS (
@articles@
)
SELECT request_id, pos,
       CAST(len(regexp_extract_all(title, '[\p{L}\p{N}][^.!?。！？]*')) AS BIGINT) AS titleNumSents,
       CAST(len(regexp_extract_all(description, '[\p{L}\p{N}][^.!?。！？]*')) AS BIGINT) AS descriptionNumSents,
       CAST(len(regexp_extract_all(content, '[\p{L}\p{N}][^.!?。！？]*')) AS BIGINT) AS contentNumSents
FROM a
