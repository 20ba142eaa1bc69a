-- The peaks and dips of `bars`. In `sides`, dips are peaks of the prices multiplied by `sign`.
sides AS (
    SELECT DISTINCT
        currency_pair, bar_time, close_price,
        unnest(['peak', 'dip']) AS level_kind,
        unnest([1, -1]) AS sign,
        unnest([greatest(open_price, close_price), -least(open_price, close_price)]) AS price
    FROM bars
    WHERE coalesce(open_price, close_price) IS NOT NULL
),
runs AS (
    SELECT currency_pair, level_kind, sign, price, list(bar_time ORDER BY bar_time) AS times
    FROM (
        SELECT
            *,
            row_number() OVER (PARTITION BY currency_pair, sign ORDER BY bar_time)
            - row_number() OVER (PARTITION BY currency_pair, sign, price ORDER BY bar_time) AS run
        FROM sides
    )
    GROUP BY currency_pair, level_kind, sign, price, run
),
history_levels AS (
    SELECT
        currency_pair, level_kind, sign, price,
        times[(len(times) + 1) // 2] AS level_time,
        (price * sign)::FLOAT AS level_price,
        len(times)::INTEGER AS plateau_size
    FROM runs
    WINDOW w AS (PARTITION BY currency_pair, sign ORDER BY times[1])
    QUALIFY lag(price) OVER w < price AND lead(price) OVER w < price
)
