-- Rate store after applying rate replies one by one in (fetched_at, request_id) order.
WITH rows AS (
    SELECT p.*, r.fetched_at FROM (@rates@) p
    JOIN (SELECT DISTINCT request_id, fetched_at FROM market_replies) r USING (request_id)
), per_reply AS (
    SELECT series, request_id, fetched_at, max(date) AS reply_max FROM rows GROUP BY ALL
), prior AS (
    SELECT series, request_id,
           max(reply_max) OVER (PARTITION BY series ORDER BY fetched_at, request_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM per_reply
)
SELECT series, date, value FROM rows JOIN prior USING (series, request_id)
WHERE mark IS NULL OR date > mark
