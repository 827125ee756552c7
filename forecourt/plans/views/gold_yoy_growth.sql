-- Each brand's units against the calendar year before. A row counts in its own year and, as the
-- base, in the next. A filter on the year therefore prunes silver to two partitions.
WITH entries AS (
    SELECT year, make, quantity AS own, NULL AS base FROM {silver}
    UNION ALL
    SELECT try_add(year, 1), make, NULL, quantity FROM {silver}
)
SELECT
    year,
    make,
    sum(own) AS total_units,
    sum(base) AS prev_year_units,
    round(try_divide(sum(own) - sum(base), sum(base)) * 100 * 100) / 100 AS yoy_growth_pct
FROM entries
GROUP BY year, make
HAVING sum(own) IS NOT NULL
