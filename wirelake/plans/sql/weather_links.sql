-- Current and forecast replies fetched at a chosen place within ten minutes after its geocoding.
WITH chosen AS (
    SELECT p.request_id AS geo_request_id, p.lat, p.lon, g.fetched_at AS geo_at
    FROM (@picked@) p JOIN (SELECT DISTINCT request_id, fetched_at FROM weather_replies) g USING (request_id)
), obs AS (
    SELECT DISTINCT request_id, endpoint, lat, lon, fetched_at FROM weather_replies WHERE endpoint IN ('weather', 'forecast')
)
SELECT c.geo_request_id, o.endpoint, o.request_id, c.lat, c.lon
FROM chosen c JOIN obs o ON o.lat = c.lat AND o.lon = c.lon
 AND o.fetched_at >= c.geo_at AND o.fetched_at <= c.geo_at + INTERVAL 10 MINUTE
