-- End-labelled bars of `source` for each of `resolutions`: every row joined to its boundaries.
resampled AS (
    SELECT
        b.resolution_minutes,
        b.currency_pair,
        b.bar_time,
        b.t,
        first(r.open_price ORDER BY r.t, r.bar_id) AS open_price,
        max(r.high_price) AS high_price,
        min(r.low_price) AS low_price,
        last(r.close_price ORDER BY r.t, r.bar_id) AS close_price,
        sum(r.volume::DOUBLE) AS volume
    FROM (
        SELECT DISTINCT resolution_minutes, currency_pair, bar_time, t
        FROM source JOIN resolutions ON t % (60 * resolution_minutes) = 0
    ) AS b
    JOIN source AS r
        ON r.currency_pair = b.currency_pair AND r.t BETWEEN b.t - 60 * b.resolution_minutes AND b.t
    GROUP BY ALL
)
