-- The Herfindahl-Hirschman index, as squared units over the squared market, and the top share.
WITH sold AS (SELECT year, make, sum(quantity) AS units FROM {silver} GROUP BY ALL)
SELECT
    year,
    count(*) AS total_brands,
    round(try_divide(sum(pow(units, 2)) * 10000, pow(sum(units), 2)) * 100) / 100 AS hhi_index,
    round(try_divide(max(units), sum(units)) * 100 * 100) / 100 AS top_brand_share_pct
FROM sold
GROUP BY ALL
