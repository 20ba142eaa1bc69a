WITH
${positive_hours},
${trends},
steps AS (
    SELECT
        *,
        coalesce(pow(close_price::DOUBLE / lag(close_price) OVER w, lag(trend) OVER w), 1) AS gain,
        trend <> lag(trend) OVER w AS changed
    FROM trends
    WINDOW w AS (PARTITION BY currency_pair ORDER BY t)
),
curve AS (
    SELECT *, product(gain) OVER (PARTITION BY currency_pair ORDER BY t) AS equity FROM steps
),
marked AS (SELECT *, max(equity) OVER (PARTITION BY currency_pair ORDER BY t) AS best FROM curve)
SELECT
    currency_pair,
    count(*) AS bar_count,
    count(*) FILTER (changed) AS trend_changes,
    arg_max(equity, t) AS final_equity,
    arg_max(close_price, t)::DOUBLE / arg_min(close_price, t) AS hold_equity,
    min(equity / best) AS worst_equity_ratio
FROM marked
GROUP BY ALL
