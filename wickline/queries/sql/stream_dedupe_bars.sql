SELECT DISTINCT currency_pair, bar_time, open_price, high_price, low_price, close_price, volume
FROM minute_bars
WHERE bar_time IS NOT NULL
