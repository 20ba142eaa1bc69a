WITH
${staged_rows},
times AS (
    SELECT DISTINCT file_path, currency_pair, bar_time
    FROM staged_rows
    WHERE bar_time IS NOT NULL AND currency_pair IS NOT NULL
)
SELECT
    a.file_path AS first_path,
    b.file_path AS second_path,
    currency_pair,
    count(*) AS shared_times,
    min(bar_time) AS shared_from,
    max(bar_time) AS shared_to
FROM times AS a JOIN times AS b USING (currency_pair, bar_time)
WHERE a.file_path < b.file_path
GROUP BY ALL
