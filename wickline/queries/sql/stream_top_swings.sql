WITH
${finite_minutes},
measured AS (
    SELECT currency_pair, bar_time, max(1 - low_price::DOUBLE / high_price) AS swing
    FROM finite_minutes
    WHERE bar_time > TIMESTAMPTZ '2021-01-01 00:00:00+00'
        AND low_price IS NOT NULL AND high_price <> 0
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY swing DESC, currency_pair, bar_time))::INTEGER AS swing_rank, *
FROM measured
QUALIFY swing_rank <= 20
