-- Price store after applying daily-price replies one by one in (fetched_at, request_id) order.
WITH rows AS (
    SELECT p.*, r.fetched_at FROM (@prices@) p
    JOIN (SELECT DISTINCT ON (request_id) request_id, fetched_at FROM market_replies) r USING (request_id)
), per_reply AS (
    SELECT ticker, request_id, fetched_at, max(date) AS reply_max FROM rows GROUP BY ALL
), prior AS (
    SELECT ticker, request_id,
           max(reply_max) OVER (PARTITION BY ticker ORDER BY fetched_at, request_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM per_reply
)
SELECT ticker, date, open, high, low, close, volume, last_refreshed, time_zone
FROM rows JOIN prior USING (ticker, request_id)
WHERE mark IS NULL OR date > mark
