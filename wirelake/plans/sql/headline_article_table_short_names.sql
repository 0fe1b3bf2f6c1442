-- The article table with the description metrics renamed.
SELECT title, description, content, url, image, publishedAt, name, domainName, publishedDate, publishedTime,
       titleNumSents, descriptionNumSents AS descNumSents, contentNumSents,
       titleNumTokens, descriptionNumTokens AS descNumTokens, contentNumTokens
FROM (
@table@
)
