WITH
weekly AS (
    SELECT
        currency_pair,
        date_trunc('week', make_timestamp(epoch_us(bar_time)))::DATE AS week_start,
        arg_max(close_price, bar_time)::DOUBLE AS price
    FROM daily_bars
    WHERE isfinite(close_price) AND close_price > 0
    GROUP BY ALL
),
ranked AS (
    SELECT
        this.*,
        count(*) OVER (PARTITION BY this.week_start) AS ranked_pairs,
        row_number() OVER (
            PARTITION BY this.week_start
            ORDER BY this.price / earlier.price DESC, this.currency_pair
        ) AS place
    FROM (
        SELECT *, ln(lead(price) OVER history / price) AS gain
        FROM weekly
        WINDOW history AS (PARTITION BY currency_pair ORDER BY week_start)
    ) AS this
    JOIN weekly AS earlier
        ON earlier.currency_pair = this.currency_pair AND earlier.week_start = this.week_start - 28
),
weights AS (
    SELECT
        *,
        ranked_pairs // 5 AS k,
        CASE WHEN place <= k THEN 1 WHEN place > ranked_pairs - k THEN -1 ELSE 0 END
            / (2 * k) AS weight
    FROM ranked
    WHERE ranked_pairs >= 5
),
trading AS (
    SELECT week_start, sum(abs(coalesce(weight, 0) - coalesce(held, 0))) AS turnover
    FROM weights
    FULL JOIN (SELECT currency_pair, week_start + 7 AS week_start, weight AS held FROM weights)
        USING (currency_pair, week_start)
    GROUP BY ALL
),
gains AS (
    SELECT week_start, ranked_pairs, coalesce(sum(weight * gain), 0) AS gross_return
    FROM weights
    GROUP BY ALL
)
SELECT
    *,
    gross_return - 0.0001 * turnover AS net_return,
    sum(gross_return - 0.0001 * turnover) OVER (ORDER BY week_start) AS cumulative_return
FROM gains JOIN trading USING (week_start)
