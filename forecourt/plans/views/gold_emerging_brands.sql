-- Every year of the recent entrants. One window gives the entry year and the base for growth.
WITH sold AS (SELECT year, make, sum(quantity) AS total_units FROM {silver} GROUP BY ALL),
history AS (
    SELECT
        *,
        min(year) OVER by_year AS entry_year,
        if(lag(year) OVER by_year + 1 = year, lag(total_units) OVER by_year, NULL) AS base
    FROM sold
    WINDOW by_year AS (PARTITION BY make ORDER BY year)
)
SELECT
    year,
    make,
    entry_year,
    total_units,
    round(try_divide(total_units - base, base) * 100 * 100) / 100 AS yoy_growth_pct
FROM history
WHERE entry_year >= {emerging_since}
