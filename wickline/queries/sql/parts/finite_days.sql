-- The rows of daily_bars with their epoch second, and with NaN and infinities as null.
finite_days AS (
    SELECT
        * REPLACE (
            CASE WHEN isfinite(open_price) THEN open_price END AS open_price,
            CASE WHEN isfinite(high_price) THEN high_price END AS high_price,
            CASE WHEN isfinite(low_price) THEN low_price END AS low_price,
            CASE WHEN isfinite(close_price) THEN close_price END AS close_price,
            CASE WHEN isfinite(volume) THEN volume END AS volume
        ),
        epoch(bar_time)::BIGINT AS t
    FROM daily_bars
    WHERE bar_time IS NOT NULL
)
