-- For each distinct hourly bar and kind, the list `x` of its last 28 days, searched on its own.
-- `peaks` has each peak's place in the list, counted from 1, and the size of its run.
frames AS (
    SELECT DISTINCT
        currency_pair, bar_time, kind, [v FOR v IN list(price) OVER w IF v IS NOT NULL] AS x
    FROM (
        SELECT
            *,
            unnest(['peak', 'dip']) AS kind,
            unnest([greatest(open_price, close_price), -least(open_price, close_price)]) AS price
        FROM finite_hours
    )
    WINDOW w AS (PARTITION BY currency_pair, kind ORDER BY t RANGE 2419200 PRECEDING)
),
frame_peaks AS (
    SELECT
        * EXCLUDE (starts),
        [
            {'place': (starts[k] + starts[k + 1] - 1) // 2, 'size': starts[k + 1] - starts[k]}
            FOR k IN range(1, len(starts))
            IF x[starts[k] - 1] < x[starts[k]] AND x[starts[k + 1]] < x[starts[k]]
        ] AS peaks
    FROM (SELECT *, [i FOR i IN range(2, len(x) + 1) IF x[i] <> x[i - 1]] AS starts FROM frames)
)
