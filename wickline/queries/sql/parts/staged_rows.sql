-- Each staged file with the cells of its lines, and the data rows of the accepted ones.
split_files AS (
    SELECT
        file_path,
        string_split(file_path, '/')[-2] AS currency_pair,
        [
            [
                CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
                FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
            ]
            FOR line IN regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n')
            IF regexp_matches(line, '\S')
        ] AS lines
    FROM staged_files
),
judged_files AS (
    SELECT
        *,
        CASE
            WHEN len(lines) = 0 THEN 'empty'
            WHEN [lower(cell) FOR cell IN lines[1][1:6]]
                = ['time', 'open', 'high', 'low', 'close', 'volume'] THEN 'accepted'
            ELSE 'mismatch'
        END AS header_state
    FROM split_files
),
staged_rows AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(cells[1], '\d{4}\.\d\d\.\d\d \d\d:\d\d')
            THEN to_timestamp(epoch(try_strptime(cells[1], '%Y.%m.%d %H:%M')))
        END AS bar_time
    FROM (
        SELECT
            file_path,
            currency_pair,
            unnest(lines[2:]) AS cells,
            generate_subscripts(lines[2:], 1)::INTEGER AS row_in_file
        FROM judged_files
        WHERE header_state = 'accepted'
    )
)
