WITH
${finite_minutes},
spans AS (SELECT currency_pair, t, 60 * unnest([15, 30, 60, 1440]) AS span FROM finite_minutes),
made AS (SELECT DISTINCT currency_pair, span, t AS next_end FROM spans WHERE t % span = 0),
covered AS (
    SELECT s.*, (t % span = 0)::INTEGER + (made.span IS NOT NULL)::INTEGER AS bars
    FROM (SELECT *, (floor(t / span)::BIGINT + 1) * span AS next_end FROM spans) AS s
    LEFT JOIN made USING (currency_pair, span, next_end)
)
SELECT
    currency_pair,
    span // 60 AS resolution_minutes,
    count(DISTINCT t) FILTER (t % span = 0) AS bars_made,
    count(DISTINCT next_end) FILTER (bars = 0) AS bars_missed,
    count(*) FILTER (bars = 0) AS rows_lost,
    count(*) FILTER (bars = 1) AS rows_once,
    count(*) FILTER (bars = 2) AS rows_twice
FROM covered
GROUP BY ALL
