-- The `positive_hours` with their two averages and the trend that these give.
trends AS (
    SELECT
        *,
        CASE
            WHEN abs(sma_1_day - sma_3_day) <= 1e-9 * sma_3_day THEN 0
            WHEN sma_1_day > sma_3_day THEN 1
            ELSE -1
        END AS trend
    FROM (
        SELECT
            *,
            avg(close_price) OVER (w RANGE 86400 PRECEDING) AS sma_1_day,
            avg(close_price) OVER (w RANGE 259200 PRECEDING) AS sma_3_day
        FROM positive_hours
        WINDOW w AS (PARTITION BY currency_pair ORDER BY t)
    )
)
