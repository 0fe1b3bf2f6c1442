-- One raw row per reading record of successful city replies (data.list elements, else data).
WITH r AS (
    SELECT DISTINCT ON (request_id) request_id, body FROM air_replies
    WHERE endpoint = 'city' AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_extract_string(body, '$.status') = 'success' AND json_type(body, '$.data') = 'OBJECT'
), recs AS (
    SELECT request_id, 0 AS rec_pos, json_extract(body, '$.data') AS d FROM r
    WHERE coalesce(json_type(body, '$.data.list'), 'NULL') = 'NULL'
    UNION ALL
    SELECT request_id, CAST(g.i AS INTEGER), json_extract(body, '$.data.list[' || g.i || ']')
    FROM r, generate_series(0, CAST(json_array_length(body, '$.data.list') AS BIGINT) - 1) AS g(i)
    WHERE json_type(body, '$.data.list') = 'ARRAY'
)
SELECT request_id, rec_pos, d ->> 'city' AS city, d ->> 'state' AS state, d ->> 'country' AS country,
       CAST(d -> 'location' -> 'coordinates' AS DOUBLE[]) AS coordinates,
       d -> 'current' -> 'pollution' ->> 'ts' AS pollution_ts,
       TRY_CAST(d -> 'current' -> 'pollution' ->> 'aqius' AS BIGINT) AS aqius,
       d -> 'current' -> 'pollution' ->> 'mainus' AS mainus,
       TRY_CAST(d -> 'current' -> 'pollution' ->> 'aqicn' AS BIGINT) AS aqicn,
       d -> 'current' -> 'pollution' ->> 'maincn' AS maincn,
       d -> 'current' -> 'weather' ->> 'ts' AS weather_ts,
       TRY_CAST(d -> 'current' -> 'weather' ->> 'tp' AS DOUBLE) AS tp,
       TRY_CAST(d -> 'current' -> 'weather' ->> 'pr' AS DOUBLE) AS pr,
       TRY_CAST(d -> 'current' -> 'weather' ->> 'hu' AS DOUBLE) AS hu,
       TRY_CAST(d -> 'current' -> 'weather' ->> 'ws' AS DOUBLE) AS ws,
       TRY_CAST(d -> 'current' -> 'weather' ->> 'wd' AS DOUBLE) AS wd,
       d -> 'current' -> 'weather' ->> 'ic' AS ic
FROM recs
