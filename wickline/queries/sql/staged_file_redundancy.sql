WITH
${staged_rows},
times AS (
    SELECT DISTINCT file_path, currency_pair, bar_time
    FROM staged_rows
    WHERE bar_time IS NOT NULL AND currency_pair IS NOT NULL
)
SELECT
    file_path,
    currency_pair,
    count(*) AS distinct_times,
    count(*) FILTER (place > 1) AS repeated_times,
    min(place) > 1 AS redundant
FROM (
    SELECT *, row_number() OVER (PARTITION BY currency_pair, bar_time ORDER BY file_path) AS place
    FROM times
)
GROUP BY ALL
