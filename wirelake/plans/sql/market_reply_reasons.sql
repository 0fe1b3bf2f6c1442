-- One row per distinct quote-service reply with whether it is usable and the first failing check.
WITH r AS (
    SELECT DISTINCT ON (request_id) request_id, function, status, body FROM market_replies
), checked AS (
    SELECT request_id, function,
        CASE
            WHEN body IS NULL THEN 'no_response'
            WHEN status IS NULL OR status <> 200 THEN 'http_status'
            WHEN trim(body) = '' THEN 'empty'
            WHEN NOT json_valid(body) THEN 'malformed'
            WHEN json_type(body) = 'OBJECT' AND (
                 coalesce(json_type(body, '$.Information'), 'NULL') <> 'NULL'
              OR coalesce(json_type(body, '$."Error Message"'), 'NULL') <> 'NULL'
              OR coalesce(json_type(body, '$.Note'), 'NULL') <> 'NULL') THEN 'error_object'
            WHEN function = 'TIME_SERIES_DAILY' AND NOT (
                 coalesce(json_type(body, '$."Meta Data"'), '') = 'OBJECT'
             AND coalesce(json_type(body, '$."Time Series (Daily)"'), '') = 'OBJECT') THEN 'missing_field'
            WHEN function = 'NEWS_SENTIMENT' AND coalesce(json_type(body, '$.feed'), '') <> 'ARRAY' THEN 'missing_field'
            WHEN function IN ('TREASURY_YIELD', 'INFLATION') AND coalesce(json_type(body, '$.data'), '') <> 'ARRAY' THEN 'missing_field'
            WHEN function NOT IN ('TIME_SERIES_DAILY', 'NEWS_SENTIMENT', 'TREASURY_YIELD', 'INFLATION') THEN 'missing_field'
        END AS reason
    FROM r
)
SELECT request_id, function, reason IS NULL AS good, reason FROM checked
