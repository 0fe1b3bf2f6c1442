-- One row per feed article of usable news-sentiment replies (used by the news queries).
WITH r AS (
    SELECT DISTINCT ON (request_id) request_id, fetched_at, body FROM market_replies
    WHERE function = 'NEWS_SENTIMENT' AND body IS NOT NULL AND json_valid(body)
      AND json_type(body) = 'OBJECT'
      AND coalesce(json_type(body, '$.Information'), 'NULL') = 'NULL'
      AND coalesce(json_type(body, '$."Error Message"'), 'NULL') = 'NULL'
      AND coalesce(json_type(body, '$.Note'), 'NULL') = 'NULL'
      AND json_type(body, '$.feed') = 'ARRAY'
)
SELECT request_id, fetched_at, CAST(g.i AS INTEGER) AS pos,
       json_extract(body, '$.feed[' || g.i || ']') AS a
FROM r, generate_series(0, CAST(json_array_length(body, '$.feed') AS BIGINT) - 1) AS g(i)
