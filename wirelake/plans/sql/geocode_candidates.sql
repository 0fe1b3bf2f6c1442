-- One row per candidate place of geocoding replies whose body is a JSON array.
WITH r AS (
    SELECT DISTINCT ON (request_id) request_id, query, body FROM weather_replies
    WHERE endpoint = 'geo' AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
), c AS (
    SELECT request_id, query, CAST(g.i AS INTEGER) AS cand_pos, json_extract(body, '$[' || g.i || ']') AS x
    FROM r, generate_series(0, CAST(json_array_length(body) AS BIGINT) - 1) AS g(i)
)
SELECT request_id, cand_pos, query, x ->> 'name' AS name, x ->> 'country' AS country, x ->> 'state' AS state,
       x -> 'local_names' ->> 'en' AS local_name_en, x -> 'local_names' ->> 'zh' AS local_name_zh,
       {'lat': TRY_CAST(x ->> 'lat' AS DOUBLE), 'lon': TRY_CAST(x ->> 'lon' AS DOUBLE)} AS coord
FROM c
