-- One row per listed country, state or city of successful catalog replies.
WITH r AS (
    SELECT DISTINCT ON (request_id) request_id, endpoint, country, state, body FROM air_replies
    WHERE endpoint IN ('countries', 'states', 'cities') AND body IS NOT NULL AND json_valid(body)
      AND json_type(body) = 'OBJECT' AND json_extract_string(body, '$.status') = 'success'
      AND json_type(body, '$.data') = 'ARRAY'
), e AS (
    SELECT request_id, endpoint, country AS req_country, state AS req_state, CAST(g.i AS INTEGER) AS pos,
           json_extract(body, '$.data[' || g.i || ']') AS x
    FROM r, generate_series(0, CAST(json_array_length(body, '$.data') AS BIGINT) - 1) AS g(i)
)
SELECT request_id, pos,
       CASE endpoint WHEN 'countries' THEN 'country' WHEN 'states' THEN 'state' ELSE 'city' END AS level,
       CASE WHEN endpoint = 'countries' THEN x ->> 'country' ELSE req_country END AS country,
       CASE WHEN endpoint = 'states' THEN x ->> 'state' WHEN endpoint = 'cities' THEN req_state END AS state,
       CASE WHEN endpoint = 'cities' THEN x ->> 'city' END AS city
FROM e
