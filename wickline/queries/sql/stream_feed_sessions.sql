WITH
${finite_minutes},
marked AS (
    SELECT *, coalesce(t - lag(t) OVER (PARTITION BY currency_pair ORDER BY t) > 900, true) AS opens
    FROM finite_minutes
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY currency_pair ORDER BY t) AS session
    FROM marked
)
SELECT
    currency_pair,
    min(bar_time) AS first_time,
    max(bar_time) AS last_time,
    count(*) AS row_count,
    count(*) FILTER (epoch(received_at) - t > 3600) AS late_rows
FROM numbered
GROUP BY currency_pair, session
