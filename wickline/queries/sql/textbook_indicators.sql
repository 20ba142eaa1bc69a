WITH
${positive_hours},
framed AS (
    SELECT *, list(close_price::DOUBLE) OVER w AS x, count(*) OVER w AS n
    FROM positive_hours
    WINDOW w AS (PARTITION BY currency_pair ORDER BY t RANGE 259200 PRECEDING)
)
SELECT
    currency_pair,
    bar_time,
    n::INTEGER AS close_count,
    list_sum([v * pow(1 - 2 / (n + 1), n - i) FOR v, i IN x])
        / list_sum([pow(1 - 2 / (n + 1), n - i) FOR v, i IN x]) AS ema_3_day,
    list_stddev_samp([ln(x[i + 1] / x[i]) FOR i IN range(1, n)]) AS return_volatility_3_day
FROM framed
