WITH
${finite_days},
measured AS (
    SELECT
        *,
        1 - low_price::DOUBLE / nullif(high_price, 0) AS theoretical_max_swing,
        open_price::DOUBLE / nullif(close_price, 0) AS theoretical_swing_open_close
    FROM finite_days
    WHERE bar_time > TIMESTAMPTZ '2021-01-01 00:00:00+00'
)
SELECT row_number() OVER w AS ratio_rank, * EXCLUDE (t)
FROM measured
WINDOW w AS (ORDER BY theoretical_swing_open_close DESC NULLS LAST, currency_pair, t)
