WITH
${finite_hours},
${finite_days},
context AS (
    SELECT
        currency_pair,
        bar_time AS daily_time,
        close_price AS daily_close,
        avg(close_price) OVER w AS sma_28_day,
        stddev_samp(close_price) OVER w / count(close_price) OVER w AS volatility_28_day
    FROM (SELECT DISTINCT * FROM finite_days)
    WINDOW w AS (PARTITION BY currency_pair ORDER BY t RANGE 2419200 PRECEDING)
)
SELECT h.*, c.* EXCLUDE (currency_pair)
FROM (SELECT DISTINCT currency_pair, bar_time, close_price FROM finite_hours) AS h
ASOF LEFT JOIN context AS c ON h.currency_pair = c.currency_pair AND h.bar_time >= c.daily_time
