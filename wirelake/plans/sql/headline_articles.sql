-- Articles of usable headline replies: one row per element of the articles array.
WITH replies AS (
    SELECT DISTINCT ON (request_id) request_id, category, lang, country, fetched_at, body
    FROM headline_replies
    WHERE body IS NOT NULL AND json_valid(body)
      AND json_type(body) = 'OBJECT' AND json_type(body, '$.articles') = 'ARRAY'
), elements AS (
    SELECT request_id, category, lang, country, fetched_at,
           CAST(g.i AS INTEGER) AS pos,
           json_extract(body, '$.articles[' || g.i || ']') AS a
    FROM replies, generate_series(0, CAST(json_array_length(body, '$.articles') AS BIGINT) - 1) AS g(i)
)
SELECT request_id, pos, category, lang, country,
       a ->> 'title' AS title, a ->> 'description' AS description, a ->> 'content' AS content,
       a ->> 'url' AS url, a ->> 'image' AS image, a ->> 'publishedAt' AS publishedAt,
       a -> 'source' ->> 'name' AS source_name, a -> 'source' ->> 'url' AS source_url
FROM elements
