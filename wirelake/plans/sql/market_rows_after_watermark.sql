-- Price rows landed from 2024-07-01 that are later than their ticker's latest earlier date.
WITH rows AS (
    SELECT p.*, r.fetched_at FROM (@prices@) p
    JOIN (SELECT DISTINCT request_id, fetched_at FROM market_replies) r USING (request_id)
), marks AS (
    SELECT ticker, max(date) AS mark FROM rows WHERE fetched_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' GROUP BY ticker
)
SELECT request_id, date, open, high, low, close, volume, r.ticker, last_refreshed, time_zone
FROM rows r LEFT JOIN marks m ON r.ticker IS NOT DISTINCT FROM m.ticker
WHERE r.fetched_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00' AND (m.mark IS NULL OR r.date > m.mark)
