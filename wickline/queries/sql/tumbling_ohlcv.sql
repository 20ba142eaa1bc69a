WITH
${finite_minutes}
SELECT
    resolution_minutes,
    currency_pair,
    to_timestamp(floor(t / (60 * resolution_minutes)) * 60 * resolution_minutes) AS bar_start,
    first(open_price ORDER BY t, bar_id) FILTER (open_price IS NOT NULL) AS open_price,
    max(high_price) AS high_price,
    min(low_price) AS low_price,
    last(close_price ORDER BY t, bar_id) FILTER (close_price IS NOT NULL) AS close_price,
    sum(volume::DOUBLE) AS volume,
    count(*) AS row_count
FROM (SELECT *, unnest([15, 30, 60, 1440]) AS resolution_minutes FROM finite_minutes)
GROUP BY ALL
