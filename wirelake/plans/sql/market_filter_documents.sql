-- Stored news articles published by one source domain.
SELECT * FROM (
@store@
) WHERE source_domain = 'www.tidewaterpost.test'
