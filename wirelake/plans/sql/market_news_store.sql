-- The article store: the first article of each distinct title (null equal to null) in load order.
WITH a AS (
@articles@
)
SELECT title, time_published, authors, url, summary, banner_image, source, category_within_source,
       source_domain, overall_sentiment_score, overall_sentiment_label
FROM a
QUALIFY row_number() OVER (PARTITION BY title ORDER BY fetched_at, request_id, pos) = 1
