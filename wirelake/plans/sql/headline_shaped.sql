-- Headline articles in the shared article layout with load order, parsed times and counts.
WITH a AS (
    SELECT x.*, r.fetched_at FROM (
@articles@
    ) x JOIN (SELECT DISTINCT request_id, fetched_at FROM headline_replies) r USING (request_id)
), t AS (
    SELECT *, CASE WHEN regexp_full_match(publishedAt, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?')
                   THEN TRY_CAST(publishedAt AS TIMESTAMPTZ) END AS ts
    FROM a
)
SELECT fetched_at, request_id, pos, title, description, content, url, image,
       ts AS publishedAt, source_name AS name, source_url AS domainName,
       CAST(timezone('UTC', ts) AS DATE) AS publishedDate, strftime(timezone('UTC', ts), '%H:%M:%S') AS publishedTime,
       CAST(len(regexp_extract_all(title, '[\p{L}\p{N}][^.!?。！？]*')) AS BIGINT) AS titleNumSents,
       CAST(len(regexp_extract_all(description, '[\p{L}\p{N}][^.!?。！？]*')) AS BIGINT) AS descriptionNumSents,
       CAST(len(regexp_extract_all(content, '[\p{L}\p{N}][^.!?。！？]*')) AS BIGINT) AS contentNumSents,
       CAST(len(regexp_extract_all(title, '[\p{L}\p{N}_]+')) AS BIGINT) AS titleNumTokens,
       CAST(len(regexp_extract_all(description, '[\p{L}\p{N}_]+')) AS BIGINT) AS descriptionNumTokens,
       CAST(len(regexp_extract_all(content, '[\p{L}\p{N}_]+')) AS BIGINT) AS contentNumTokens
FROM t
