-- Each headline article with its source flattened to name and domainName.
WITH a AS (
@articles@
)
SELECT request_id, pos, title, source_name AS name, source_url AS domainName FROM a
