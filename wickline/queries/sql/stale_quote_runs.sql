WITH
${finite_minutes},
closes AS (
    SELECT currency_pair, bar_time, arg_max(close_price, bar_id) AS close_price
    FROM finite_minutes
    WHERE close_price IS NOT NULL
    GROUP BY ALL
),
numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY currency_pair ORDER BY bar_time)
        - row_number() OVER (PARTITION BY currency_pair, close_price ORDER BY bar_time) AS run
    FROM closes
)
SELECT
    currency_pair,
    min(bar_time) AS run_start,
    max(bar_time) AS run_end,
    count(*) AS bar_count,
    close_price
FROM numbered
GROUP BY currency_pair, close_price, run
HAVING bar_count >= 15
