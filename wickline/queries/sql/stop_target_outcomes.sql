WITH
${finite_minutes},
bars AS (
    SELECT
        *,
        1.005::DOUBLE * close_price AS target_price,
        0.995::DOUBLE * close_price AS stop_price,
        max(t) OVER (PARTITION BY currency_pair) AS last_t
    FROM finite_minutes
    WHERE 0 < low_price AND close_price BETWEEN low_price AND high_price
    QUALIFY row_number() OVER (PARTITION BY currency_pair, t ORDER BY bar_id DESC) = 1
),
day_ahead AS (
    SELECT
        entry.currency_pair,
        entry.t,
        min(later.bar_time) FILTER (later.t > entry.t AND later.low_price <= entry.stop_price)
            AS stopped,
        min(later.bar_time) FILTER (later.t > entry.t AND later.high_price >= entry.target_price)
            AS reached,
        max(later.bar_time) AS last_time,
        arg_max(later.close_price, later.t) AS last_close
    FROM bars AS entry
    JOIN bars AS later
        ON later.currency_pair = entry.currency_pair AND later.t BETWEEN entry.t AND entry.t + 86400
    GROUP BY ALL
)
SELECT
    currency_pair,
    bar_time,
    close_price AS entry_price,
    CASE
        WHEN stopped <= coalesce(reached, stopped) THEN 'stop'
        WHEN reached IS NOT NULL THEN 'target'
        WHEN last_t >= t + 86400 THEN 'timeout'
        ELSE 'open'
    END AS outcome,
    coalesce(least(stopped, reached), last_time) AS exit_time,
    CASE outcome WHEN 'stop' THEN stop_price WHEN 'target' THEN target_price ELSE last_close END
        AS exit_price
FROM bars JOIN day_ahead USING (currency_pair, t)
