-- One row per word token of each headline article's content, in order.
WITH a AS (
@articles@
), t AS (
    SELECT request_id, pos, regexp_extract_all(content, '[\p{L}\p{N}_]+') AS toks FROM a
)
SELECT request_id, pos, CAST(i - 1 AS INTEGER) AS token_pos, toks[i] AS token
FROM t, generate_series(1, CAST(len(toks) AS BIGINT)) AS g(i)
