WITH
${positive_hours},
${trends}
SELECT
    currency_pair,
    bar_time,
    CASE trend WHEN 1 THEN 'up' ELSE 'down' END AS direction,
    close_price, sma_1_day, sma_3_day
FROM trends
WHERE trend <> 0
QUALIFY trend = -lag(trend) OVER (PARTITION BY currency_pair ORDER BY t)
