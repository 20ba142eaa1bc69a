WITH
${finite_minutes},
bars AS (
    SELECT currency_pair, t, low_price::DOUBLE AS low_price, high_price::DOUBLE AS high_price
    FROM finite_minutes
    WHERE 0 < low_price AND low_price <= high_price
    QUALIFY row_number() OVER (PARTITION BY currency_pair, t ORDER BY bar_id DESC) = 1
),
candles AS (
    SELECT *, 1 - min(low_price) OVER frame / max(high_price) OVER frame AS x
    FROM bars, (VALUES (15), (30), (60), (1440)) AS resolutions (resolution_minutes)
    WINDOW frame AS (
        PARTITION BY resolution_minutes, currency_pair
        ORDER BY t RANGE 60 * resolution_minutes PRECEDING
    )
),
examples AS (
    SELECT
        resolution_minutes,
        x,
        1 - later.low_price / later.high_price AS y,
        later.t <= epoch(TIMESTAMP '2021-01-01') AS is_training
    FROM candles
    JOIN bars AS later ON later.currency_pair = candles.currency_pair AND later.t = candles.t + 900
),
lines AS (
    SELECT
        resolution_minutes,
        count(*) AS train_rows,
        coalesce(nullif(regr_slope(y, x), 'NaN'), 0) AS slope,
        avg(y) - slope * avg(x) AS intercept
    FROM examples
    WHERE is_training
    GROUP BY resolution_minutes
),
trials AS (
    SELECT
        resolution_minutes, train_rows, count(*) AS test_rows, intercept, slope,
        sqrt(avg((intercept + slope * x - y) ** 2)) AS test_rmse
    FROM examples JOIN lines USING (resolution_minutes)
    WHERE NOT is_training
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY test_rmse, resolution_minutes) = 1 AS is_best FROM trials
