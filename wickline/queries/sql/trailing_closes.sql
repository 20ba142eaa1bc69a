WITH
${finite_hours},
listed AS (
    SELECT currency_pair, bar_time, [x FOR x IN list(close_price) OVER w IF x IS NOT NULL] AS closes
    FROM finite_hours
    WINDOW w AS (PARTITION BY currency_pair ORDER BY t RANGE 86400 PRECEDING)
)
SELECT *, len(closes)::INTEGER AS close_count FROM listed
