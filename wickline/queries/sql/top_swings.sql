WITH
${finite_hours},
measured AS (
    SELECT *, 1 - low_price::DOUBLE / nullif(high_price, 0) AS maximum_swing_per_day
    FROM finite_hours
    WHERE bar_time > TIMESTAMPTZ '2021-01-01 00:00:00+00'
)
SELECT (row_number() OVER w)::INTEGER AS swing_rank, * EXCLUDE (t)
FROM measured
WINDOW w AS (ORDER BY maximum_swing_per_day DESC NULLS LAST, currency_pair, t)
QUALIFY swing_rank <= 20
