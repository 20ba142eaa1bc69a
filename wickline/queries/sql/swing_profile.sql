WITH
${finite_hours}
SELECT
    currency_pair,
    bar_time > TIMESTAMPTZ '2021-01-01 00:00:00+00' AS after_cutoff,
    hour(bar_time AT TIME ZONE 'UTC')::INTEGER AS hour_of_day,
    count(*) AS bar_count,
    avg(1 - low_price::DOUBLE / high_price) AS mean_swing,
    max(1 - low_price::DOUBLE / high_price) AS max_swing,
    avg(volume) AS mean_volume
FROM (SELECT DISTINCT * FROM finite_hours)
WHERE 0 < low_price AND low_price <= high_price
GROUP BY ALL
