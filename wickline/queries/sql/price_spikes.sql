WITH
${finite_minutes}
SELECT
    bar_id, currency_pair, bar_time, close_price,
    avg(close_price) OVER w AS baseline_mean,
    (close_price - baseline_mean) / stddev_samp(close_price) OVER w AS z_score
FROM finite_minutes
WHERE close_price IS NOT NULL
WINDOW w AS (PARTITION BY currency_pair ORDER BY t RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w >= 10
    AND min(close_price) OVER w < max(close_price) OVER w
    AND abs(z_score) > 6
