WITH
${finite_hours},
listed AS (
    SELECT currency_pair, bar_time, [x FOR x IN list(close_price) OVER w IF x IS NOT NULL] AS closes
    FROM finite_hours
    WINDOW w AS (PARTITION BY currency_pair ORDER BY t RANGE 86400 PRECEDING)
),
swept AS (SELECT *, len(closes) AS n, unnest([1, 2, 8, 20]) AS s FROM listed)
SELECT
    currency_pair,
    bar_time,
    s AS smoothing_factor,
    n::INTEGER AS close_count,
    CASE WHEN s <> n + 1 THEN
        list_sum([x * pow(s / (n + 1), n - i) FOR x, i IN closes])
        / list_sum([pow(s / (n + 1), n - i) FOR x, i IN closes])
    END AS ema_1_day
FROM swept
