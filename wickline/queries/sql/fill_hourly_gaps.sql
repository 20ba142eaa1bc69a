WITH
${finite_hours},
spans AS (
    SELECT *, coalesce(lead(t) OVER (PARTITION BY currency_pair ORDER BY t) - t, 3600) AS lasts
    FROM (
        SELECT DISTINCT currency_pair, t, close_price
        FROM finite_hours
        WHERE close_price IS NOT NULL
    )
)
SELECT
    currency_pair,
    to_timestamp(t + age * 3600) AS bar_time,
    close_price,
    age::INTEGER AS hours_stale
FROM (SELECT *, unnest(range(lasts // 3600)) AS age FROM spans)
