WITH
${finite_minutes},
source AS (FROM finite_minutes),
resolutions AS (SELECT unnest([60, 1440]) AS resolution_minutes),
${resampled},
bars AS (FROM resampled WHERE resolution_minutes = 60),
${indicators},
measured AS (
    SELECT
        *,
        CASE resolution_minutes WHEN 60 THEN 'hourly_swing' ELSE 'daily_ratio' END AS report,
        1 - low_price::DOUBLE / nullif(high_price, 0) AS swing,
        open_price::DOUBLE / nullif(close_price, 0) AS open_close_ratio,
        CASE resolution_minutes WHEN 60 THEN swing ELSE open_close_ratio END AS measure
    FROM (FROM indicators UNION ALL BY NAME FROM resampled WHERE resolution_minutes = 1440)
    WHERE bar_time > TIMESTAMPTZ '2021-01-01 00:00:00+00'
)
SELECT
    report,
    row_number() OVER (PARTITION BY report ORDER BY measure DESC, currency_pair, t) AS report_rank,
    currency_pair, bar_time, swing, open_close_ratio, sma_3_day, ema_3_day, volatility_3_day
FROM measured
QUALIFY report = 'daily_ratio' OR report_rank <= 20
