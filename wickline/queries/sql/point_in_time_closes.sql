WITH
versions AS (
    SELECT
        currency_pair,
        bar_time,
        coalesce(sent_at, received_at) AS known_from,
        CASE WHEN withdrawn IS NOT TRUE AND isfinite(close_price) THEN close_price END
            AS known_close,
        min(known_from) OVER (strongest_first ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS overruled_at,
        first_value(known_close) OVER strongest_first AS final_close
    FROM (FROM minute_bars UNION ALL BY NAME FROM bar_revisions)
    WHERE bar_time IS NOT NULL
    WINDOW strongest_first AS (
        PARTITION BY currency_pair, bar_time ORDER BY revision_id DESC NULLS LAST, bar_id DESC
    )
),
hours AS (
    SELECT DISTINCT currency_pair, to_timestamp(3600 * (floor(epoch(bar_time) / 3600) + 1)) AS as_of
    FROM minute_bars
    WHERE bar_time IS NOT NULL
)
SELECT
    hours.currency_pair,
    as_of,
    max(bar_time) AS known_time,
    arg_max(known_close, bar_time) AS known_close,
    arg_max_null(final_close, bar_time) AS final_close
FROM hours
LEFT JOIN versions
    ON versions.currency_pair = hours.currency_pair
    AND bar_time < as_of
    AND known_from <= as_of
    AND (overruled_at <= as_of) IS NOT TRUE
    AND known_close IS NOT NULL
GROUP BY ALL
