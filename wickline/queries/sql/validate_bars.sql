WITH
screened AS (
    SELECT
        *,
        [CASE WHEN isfinite(v) THEN v END FOR v IN [open_price, high_price, low_price, close_price]]
            AS p
    FROM minute_bars
)
SELECT
    bar_id, currency_pair, bar_time,
    [
        fault FOR fault IN [
            CASE WHEN bar_time IS NULL THEN 'no_time' END,
            CASE WHEN list_count(p) < 4 THEN 'missing_price' END,
            CASE WHEN list_min(p) <= 0 THEN 'non_positive_price' END,
            CASE WHEN p[3] > p[2] THEN 'low_above_high' END,
            CASE WHEN p[1] > p[2] OR p[4] > p[2] OR p[1] < p[3] OR p[4] < p[3]
                THEN 'body_outside_range' END,
            CASE WHEN volume IS NULL OR NOT isfinite(volume) OR volume < 0 THEN 'bad_volume' END
        ]
        IF fault IS NOT NULL
    ] AS faults
FROM screened
WHERE len(faults) > 0
