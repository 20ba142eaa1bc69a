WITH
${positive_hours},
hourly_returns AS (
    SELECT b.currency_pair, b.t, b.close_price::DOUBLE / a.close_price - 1 AS r
    FROM positive_hours AS a
    JOIN positive_hours AS b ON b.currency_pair = a.currency_pair AND b.t = a.t + 3600
)
SELECT
    p.currency_pair,
    m.currency_pair AS major_pair,
    count(*) AS shared_hours,
    CASE WHEN min(p.r) < max(p.r) AND min(m.r) < max(m.r) THEN corr(p.r, m.r) END AS correlation
FROM hourly_returns AS p JOIN hourly_returns AS m USING (t)
WHERE m.currency_pair IN ('EURUSD', 'USDJPY', 'AUDUSD', 'GBPUSD', 'USDCAD')
    AND m.currency_pair <> p.currency_pair
GROUP BY ALL
