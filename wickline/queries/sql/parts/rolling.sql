-- Every minute bar with the candle of the `span` that ends at it.
rolling AS (
    SELECT
        b.bar_id,
        b.currency_pair,
        b.bar_time,
        first(r.open_price ORDER BY r.t, r.bar_id) AS open_price,
        max(r.high_price) AS high_price,
        min(r.low_price) AS low_price,
        last(r.close_price ORDER BY r.t, r.bar_id) AS close_price,
        sum(r.volume::DOUBLE) AS volume
    FROM (
        SELECT *, unnest(generate_series(t - (SELECT seconds FROM span), t, 60)) AS covered
        FROM finite_minutes
    ) AS b
    JOIN finite_minutes AS r ON r.currency_pair = b.currency_pair AND r.t = b.covered
    GROUP BY ALL
)
