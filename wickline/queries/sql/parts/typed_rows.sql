-- The `staged_rows` with their five numbers.
typed_rows AS (
    SELECT
        file_path, row_in_file, currency_pair, bar_time,
        numbers[1] AS open_price, numbers[2] AS high_price, numbers[3] AS low_price,
        numbers[4] AS close_price, numbers[5] AS volume
    FROM (
        SELECT
            *,
            [
                CASE WHEN regexp_full_match(
                    lower(cell), ' *([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan) *'
                ) THEN try_cast(trim(cell) AS FLOAT) END
                FOR cell IN cells[2:6]
            ] AS numbers
        FROM staged_rows
    )
)
