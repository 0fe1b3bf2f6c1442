-- News feed articles with their load order and typed fields (used by the news queries).
WITH items AS (
@items@
)
SELECT request_id, fetched_at, pos, a ->> 'title' AS title,
       CASE WHEN regexp_full_match(a ->> 'time_published', '\d{8}T\d{6}')
            THEN TRY_CAST(strptime(a ->> 'time_published', '%Y%m%dT%H%M%S') AS TIMESTAMP) END AS time_published,
       CAST(a -> 'authors' AS VARCHAR[]) AS authors, a ->> 'url' AS url, a ->> 'summary' AS summary,
       a ->> 'banner_image' AS banner_image, a ->> 'source' AS source,
       a ->> 'category_within_source' AS category_within_source, a ->> 'source_domain' AS source_domain,
       TRY_CAST(a ->> 'overall_sentiment_score' AS DOUBLE) AS overall_sentiment_score,
       a ->> 'overall_sentiment_label' AS overall_sentiment_label
FROM items
