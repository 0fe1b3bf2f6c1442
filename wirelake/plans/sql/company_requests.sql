-- Eight dataset requests per distinct watched stock symbol.
WITH s AS (SELECT DISTINCT symbol FROM watchlist WHERE contains(charting_symbol, 'STOCK')),
d(dataset, path) AS (VALUES
    ('fin_is', '/financials'), ('fin_is_qt', '/financials/quarter'),
    ('fin_bs', '/financials/balance-sheet'), ('fin_bs_qt', '/financials/balance-sheet/quarter'),
    ('fin_cf', '/financials/cash-flow'), ('fin_cf_qt', '/financials/cash-flow/quarter'),
    ('comps', ''), ('key_data', ''))
SELECT symbol AS ticker, dataset, 'https://www.tickerdesk.test/investing/stock/' || lower(symbol) || path AS url
FROM s, d
