-- Each headline article's publish instant with its UTC date and time of day.
SELECT request_id, pos, publishedAt, publishedDate, publishedTime FROM (
@shaped@
)
