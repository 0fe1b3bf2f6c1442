-- Articles landed from 2024-07-01 whose title was neither landed before nor seen earlier.
WITH a AS (
@articles@
), stored AS (
    SELECT DISTINCT title FROM a WHERE fetched_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
), batch AS (
    SELECT * FROM a WHERE fetched_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY fetched_at, request_id, pos) = 1
)
SELECT request_id, pos, title, time_published FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.title IS NOT DISTINCT FROM b.title)
