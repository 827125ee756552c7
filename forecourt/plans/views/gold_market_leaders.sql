-- Brands ranked by units in each year. Only the distinct totals of a year are sorted, never all
-- its brands. The count names the share too, so that both uses of "sold" share one scan.
WITH sold AS (
    SELECT year, make, sum(quantity) AS total_units, round(sum(pct) * 100) / 100 AS share
    FROM {silver}
    GROUP BY ALL
),
ties AS (
    SELECT year, total_units, greatest(count(*), count(share)) AS tied FROM sold GROUP BY ALL
),
places AS (
    SELECT
        year,
        total_units,
        1 - tied + sum(tied) OVER (PARTITION BY year ORDER BY total_units DESC) AS ranking
    FROM ties
)
SELECT year, make, total_units, share AS total_market_share, ranking
FROM sold JOIN places USING (year, total_units)
