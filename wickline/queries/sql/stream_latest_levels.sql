WITH
${finite_hours},
bars AS (FROM finite_hours QUALIFY t >= max(t) OVER (PARTITION BY currency_pair) - 2419200),
${history_levels},
latest AS (
    SELECT currency_pair, max(bar_time) AS bar_time, last(close_price ORDER BY t) AS close_price
    FROM bars
    GROUP BY ALL
)
SELECT
    latest.*,
    max(level_time) FILTER (sign = 1) AS peak_time,
    arg_max(level_price, level_time) FILTER (sign = 1) AS peak_price,
    max(level_time) FILTER (sign = -1) AS dip_time,
    arg_max(level_price, level_time) FILTER (sign = -1) AS dip_price
FROM latest LEFT JOIN history_levels USING (currency_pair)
GROUP BY ALL
