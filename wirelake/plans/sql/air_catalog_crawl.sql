-- Places reachable from listed countries through listed states to listed cities.
WITH e AS (@entries@),
countries AS (SELECT DISTINCT country FROM e WHERE level = 'country'),
states AS (SELECT DISTINCT country, state FROM e WHERE level = 'state' AND country IN (SELECT country FROM countries))
SELECT DISTINCT e.country, e.state, e.city FROM e
JOIN states s ON s.country = e.country AND s.state = e.state
WHERE e.level = 'city'
