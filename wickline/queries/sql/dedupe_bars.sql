SELECT
    currency_pair, bar_time, bar_id, open_price, high_price, low_price, close_price, volume,
    count(*) OVER w AS copies,
    count(DISTINCT [open_price, high_price, low_price, close_price, volume]) OVER w > 1
        AS conflicting
FROM minute_bars
WHERE bar_time IS NOT NULL
WINDOW w AS (PARTITION BY currency_pair, bar_time)
QUALIFY bar_id = max(bar_id) OVER w
