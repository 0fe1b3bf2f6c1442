-- Watched symbols whose charting symbol contains STOCK (case-sensitive).
SELECT symbol FROM watchlist WHERE contains(charting_symbol, 'STOCK')
