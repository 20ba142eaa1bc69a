WITH
ticks AS (
    SELECT event_type AS currency_pair, ts, event_id, round(value * 100) AS price
    FROM events
    WHERE event_type IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
),
bars AS (
    SELECT
        h.currency_pair,
        h.bar_time,
        epoch(h.bar_time)::BIGINT AS t,
        first(price ORDER BY ts, event_id, price) AS open_price,
        max(price) AS high_price,
        min(price) AS low_price,
        last(price ORDER BY ts, event_id, price) AS close_price,
        count(*)::DOUBLE AS volume
    FROM (
        SELECT DISTINCT currency_pair, date_trunc('hour', ts) AS bar_time
        FROM ticks
        WHERE minute(ts) = 0
    ) AS h
    JOIN ticks AS k
        ON k.currency_pair = h.currency_pair
        AND k.ts >= h.bar_time - INTERVAL 1 HOUR
        AND k.ts < h.bar_time + INTERVAL 1 MINUTE
    GROUP BY ALL
),
${indicators}
SELECT * EXCLUDE (t) FROM indicators
