WITH
gaps AS (
    SELECT
        currency_pair,
        lag(bar_time) OVER (PARTITION BY currency_pair ORDER BY bar_time) AS gap_start,
        bar_time AS gap_end
    FROM (SELECT DISTINCT currency_pair, bar_time FROM minute_bars WHERE bar_time IS NOT NULL)
),
timed AS (SELECT *, epoch(gap_start)::BIGINT AS a, epoch(gap_end)::BIGINT AS b FROM gaps)
SELECT
    currency_pair, gap_start, gap_end,
    (b - a) // 60 AS elapsed_minutes,
    -- Weeks since the epoch start on Thursday, so the market is shut from their hour 46 to hour 94.
    (b - a - list_sum([
        greatest(least(b, week * 604800 + 94 * 3600) - greatest(a, week * 604800 + 46 * 3600), 0)
        FOR week IN generate_series(a // 604800 - 1, b // 604800)
    ]))::BIGINT // 60 AS trading_minutes
FROM timed
WHERE trading_minutes > 15
