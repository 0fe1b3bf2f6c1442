WITH items AS (
@items@
), kids AS (
    SELECT request_id, fetched_at, pos, a, CAST(g.i AS INTEGER) AS topic_pos,
           json_extract(a, '$.topics[' || g.i || ']') AS t
    FROM items, generate_series(0, CAST(coalesce(json_array_length(a, '$.topics'), 0) AS BIGINT) - 1) AS g(i)
)
SELECT request_id, pos, topic_pos, a ->> 'title' AS title,
       CASE WHEN regexp_full_match(a ->> 'time_published', '\d{8}T\d{6}')
            THEN TRY_CAST(strptime(a ->> 'time_published', '%Y%m%dT%H%M%S') AS TIMESTAMP) END AS time_published,
       t ->> 'topic' AS topic, TRY_CAST(t ->> 'relevance_score' AS DOUBLE) AS relevance_score
FROM kids
