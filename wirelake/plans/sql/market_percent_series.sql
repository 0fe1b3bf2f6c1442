-- Dated fractional rates of usable treasury-yield and inflation replies.
WITH r AS (
    SELECT DISTINCT ON (request_id) request_id, function, body FROM market_replies
    WHERE function IN ('TREASURY_YIELD', 'INFLATION') AND body IS NOT NULL AND json_valid(body)
      AND json_type(body) = 'OBJECT'
      AND coalesce(json_type(body, '$.Information'), 'NULL') = 'NULL'
      AND coalesce(json_type(body, '$."Error Message"'), 'NULL') = 'NULL'
      AND coalesce(json_type(body, '$.Note'), 'NULL') = 'NULL'
      AND json_type(body, '$.data') = 'ARRAY'
), e AS (
    SELECT request_id, lower(function) AS series, unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS x FROM r
)
SELECT request_id, series, TRY_CAST(x ->> 'date' AS DATE) AS date,
       CASE WHEN x ->> 'value' = '.' THEN NULL ELSE TRY_CAST(x ->> 'value' AS DOUBLE) / 100 END AS value
FROM e
WHERE x ->> 'value' = '.' OR TRY_CAST(x ->> 'value' AS DOUBLE) IS NOT NULL
