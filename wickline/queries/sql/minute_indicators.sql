WITH
${finite_minutes},
instants AS (
    SELECT
        currency_pair,
        t,
        list(close_price::DOUBLE ORDER BY bar_id) FILTER (close_price IS NOT NULL) AS closes
    FROM finite_minutes
    GROUP BY ALL
),
framed AS (
    SELECT currency_pair, t, flatten(list(closes) OVER w) AS x
    FROM instants
    WINDOW w AS (PARTITION BY currency_pair ORDER BY t RANGE 259200 PRECEDING)
),
results AS (
    SELECT
        currency_pair,
        t,
        list_avg(x) AS sma_3_day,
        CASE WHEN n > 1 THEN
            list_sum([v * pow(a, n - i) FOR v, i IN x]) * (1 - a) / (1 - pow(a, n))
        END AS ema_3_day,
        list_stddev_samp(x) / n AS volatility_3_day
    FROM (SELECT *, len(x) AS n, 2 / (len(x) + 1) AS a FROM framed)
)
SELECT bar_id, currency_pair, bar_time, sma_3_day, ema_3_day, volatility_3_day
FROM finite_minutes JOIN results USING (currency_pair, t)
