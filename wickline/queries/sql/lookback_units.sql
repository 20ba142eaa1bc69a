WITH
${finite_minutes}
SELECT
    bar_id, currency_pair, bar_time,
    count(*) OVER (w RANGE 0 PRECEDING) AS rows_0_minutes,
    max(high_price) OVER (w RANGE 0 PRECEDING) AS high_0_minutes,
    count(*) OVER (w RANGE 120 PRECEDING) AS rows_2_minutes,
    max(high_price) OVER (w RANGE 120 PRECEDING) AS high_2_minutes,
    count(*) OVER (w RANGE 7200 PRECEDING) AS rows_2_hours,
    max(high_price) OVER (w RANGE 7200 PRECEDING) AS high_2_hours,
    count(*) OVER (w RANGE 172800 PRECEDING) AS rows_2_days,
    max(high_price) OVER (w RANGE 172800 PRECEDING) AS high_2_days,
    count(*) OVER (w RANGE 1209600 PRECEDING) AS rows_2_weeks,
    max(high_price) OVER (w RANGE 1209600 PRECEDING) AS high_2_weeks
FROM finite_minutes
WINDOW w AS (PARTITION BY currency_pair ORDER BY t)
