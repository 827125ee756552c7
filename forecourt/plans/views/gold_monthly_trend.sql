-- The market's units and its number of reporting brands per month.
WITH reported AS (SELECT year, month, make, sum(quantity) AS units FROM {silver} GROUP BY ALL)
SELECT year, month, sum(units) AS total_market_units, count(make) AS active_brands
FROM reported
GROUP BY ALL
