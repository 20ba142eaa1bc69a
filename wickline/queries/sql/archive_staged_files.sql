WITH
${staged_rows},
${typed_rows}
SELECT
    currency_pair,
    coalesce(strftime(make_timestamp(epoch_us(bar_time)), '%Y-%m'), 'undated') AS archive_month,
    count(DISTINCT file_path) AS source_files,
    count(*) AS row_count,
    min(bar_time) AS first_time,
    max(bar_time) AS last_time,
    min(low_price) FILTER (isfinite(low_price)) AS low_price,
    max(high_price) FILTER (isfinite(high_price)) AS high_price
FROM typed_rows
WHERE currency_pair IS NOT NULL
GROUP BY ALL
