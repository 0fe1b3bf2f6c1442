-- One row per trading day of each usable daily-price reply.
WITH r AS (
    SELECT DISTINCT ON (request_id) request_id, body FROM market_replies
    WHERE function = 'TIME_SERIES_DAILY' AND body IS NOT NULL AND json_valid(body)
      AND json_type(body) = 'OBJECT'
      AND coalesce(json_type(body, '$.Information'), 'NULL') = 'NULL'
      AND coalesce(json_type(body, '$."Error Message"'), 'NULL') = 'NULL'
      AND coalesce(json_type(body, '$.Note'), 'NULL') = 'NULL'
      AND json_type(body, '$."Meta Data"') = 'OBJECT'
      AND json_type(body, '$."Time Series (Daily)"') = 'OBJECT'
), d AS (
    SELECT request_id, body, unnest(json_keys(body, '$."Time Series (Daily)"')) AS k FROM r
), v AS (
    SELECT request_id, k, body, json_extract(body, '$."Time Series (Daily)"') -> ('$."' || k || '"') AS day FROM d
)
SELECT request_id,
       TRY_CAST(k AS DATE) AS date,
       TRY_CAST(day ->> '$."1. open"' AS DOUBLE) AS open,
       TRY_CAST(day ->> '$."2. high"' AS DOUBLE) AS high,
       TRY_CAST(day ->> '$."3. low"' AS DOUBLE) AS low,
       TRY_CAST(day ->> '$."4. close"' AS DOUBLE) AS close,
       TRY_CAST(day ->> '$."5. volume"' AS BIGINT) AS volume,
       json_extract_string(body, '$."Meta Data"."2. Symbol"') AS ticker,
       TRY_CAST(json_extract_string(body, '$."Meta Data"."3. Last Refreshed"') AS TIMESTAMP) AS last_refreshed,
       json_extract_string(body, '$."Meta Data"."5. Time Zone"') AS time_zone
FROM v
