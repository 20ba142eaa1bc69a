WITH
${staged_rows},
contents AS (
    SELECT
        f.file_path,
        count(cells) AS data_rows,
        count(cells) - count(bar_time) AS bad_times,
        5 * count(cells) - coalesce(sum(len([
            cell FOR cell IN cells[2:6]
            IF regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        ])), 0)::BIGINT AS bad_numbers,
        min(bar_time) AS first_time,
        max(bar_time) AS last_time
    FROM judged_files AS f LEFT JOIN staged_rows USING (file_path)
    WHERE header_state = 'accepted'
    GROUP BY f.file_path
)
SELECT * EXCLUDE (lines) FROM judged_files LEFT JOIN contents USING (file_path)
