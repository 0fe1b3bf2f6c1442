-- Word-token counts (runs of Unicode letters, digits and underscore) of each headline article.
WITH a AS (
@articles@
)
SELECT request_id, pos,
       CAST(len(regexp_extract_all(title, '[\p{L}\p{N}_]+')) AS BIGINT) AS titleNumTokens,
       CAST(len(regexp_extract_all(description, '[\p{L}\p{N}_]+')) AS BIGINT) AS descriptionNumTokens,
       CAST(len(regexp_extract_all(content, '[\p{L}\p{N}_]+')) AS BIGINT) AS contentNumTokens
FROM a
