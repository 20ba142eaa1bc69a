WITH
${finite_minutes},
source AS (SELECT *, epoch(received_at) - t > 3600 AS late FROM finite_minutes),
resolutions AS (SELECT 60 AS resolution_minutes),
${resampled}
SELECT
    b.* EXCLUDE (resolution_minutes, t),
    count(*) FILTER (r.late) AS late_rows,
    CASE WHEN bool_and(r.late) FILTER (r.t = b.t) THEN 'insert' ELSE 'update' END AS change_kind
FROM resampled AS b
JOIN source AS r ON r.currency_pair = b.currency_pair AND r.t BETWEEN b.t - 3600 AND b.t
GROUP BY ALL
HAVING late_rows > 0
