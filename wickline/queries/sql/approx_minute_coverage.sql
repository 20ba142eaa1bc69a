WITH
${finite_minutes}
SELECT
    currency_pair,
    year(bar_time AT TIME ZONE 'UTC')::INTEGER AS bar_year,
    count(*) AS row_count,
    count(DISTINCT t) AS distinct_minutes,
    count(DISTINCT floor(t / 3600)) AS distinct_hours
FROM finite_minutes
GROUP BY ALL
