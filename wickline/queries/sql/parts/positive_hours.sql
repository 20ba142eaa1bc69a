-- The distinct hourly bars with a positive, finite close.
positive_hours AS (
    SELECT DISTINCT currency_pair, bar_time, epoch(bar_time)::BIGINT AS t, close_price
    FROM hourly_bars
    WHERE isfinite(close_price) AND close_price > 0
)
