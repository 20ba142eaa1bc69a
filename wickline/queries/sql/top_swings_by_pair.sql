WITH
${finite_days},
measured AS (
    SELECT DISTINCT
        currency_pair,
        year(bar_time AT TIME ZONE 'UTC')::INTEGER AS bar_year,
        bar_time,
        1 - low_price::DOUBLE / nullif(high_price, 0) AS swing
    FROM finite_days
    WHERE swing IS NOT NULL
)
SELECT currency_pair, bar_year, (row_number() OVER w)::INTEGER AS swing_rank, bar_time, swing
FROM measured
WINDOW w AS (PARTITION BY currency_pair, bar_year ORDER BY swing DESC, bar_time)
QUALIFY swing_rank <= 20
