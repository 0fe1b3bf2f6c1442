-- Ticker rows of articles admitted to the store (first occurrence of their title).
WITH a AS (
@articles@
), admitted AS (
    SELECT request_id, pos FROM a
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY fetched_at, request_id, pos) = 1
)
SELECT k.* FROM (
@children@
) k JOIN admitted USING (request_id, pos)
