WITH
${finite_minutes},
dated AS (
    SELECT *, clock::DATE + (hour(clock) >= 17)::INTEGER AS trading_date
    FROM (SELECT *, bar_time AT TIME ZONE 'America/New_York' AS clock FROM finite_minutes)
)
SELECT
    period_kind,
    currency_pair,
    date_trunc(period_kind, trading_date)::DATE AS period_start,
    first(open_price ORDER BY t, bar_id) FILTER (open_price IS NOT NULL) AS open_price,
    max(high_price) AS high_price,
    min(low_price) AS low_price,
    last(close_price ORDER BY t, bar_id) FILTER (close_price IS NOT NULL) AS close_price,
    sum(volume::DOUBLE) AS volume,
    count(*) AS row_count
FROM (SELECT *, unnest(['day', 'week', 'month']) AS period_kind FROM dated)
GROUP BY ALL
