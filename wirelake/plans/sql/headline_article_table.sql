-- The article table after upserting every headline article on title: the last occurrence of
-- each non-null title in load order, plus every null-title article.
WITH s AS (
@shaped@
)
SELECT title, description, content, url, image, publishedAt, name, domainName, publishedDate, publishedTime,
       titleNumSents, descriptionNumSents, contentNumSents, titleNumTokens, descriptionNumTokens, contentNumTokens
FROM s WHERE title IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY title ORDER BY fetched_at DESC, request_id DESC, pos DESC) = 1
UNION ALL
SELECT title, description, content, url, image, publishedAt, name, domainName, publishedDate, publishedTime,
       titleNumSents, descriptionNumSents, contentNumSents, titleNumTokens, descriptionNumTokens, contentNumTokens
FROM s WHERE title IS NULL
