-- The ten most recent stored prices, by date then ticker.
SELECT ticker, date, close FROM (
@store@
) ORDER BY date DESC NULLS LAST, ticker ASC NULLS LAST LIMIT 10
