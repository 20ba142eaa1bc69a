WITH
${finite_hours},
bars AS (FROM finite_hours),
${history_levels}
SELECT
    l.currency_pair, l.level_kind, level_time, level_price,
    min(s.bar_time) AS break_time,
    arg_min(s.close_price, s.bar_time) AS break_close
FROM history_levels AS l
LEFT JOIN sides AS s
    ON s.currency_pair = l.currency_pair AND s.sign = l.sign
    AND s.bar_time > level_time AND s.close_price * s.sign > l.price
GROUP BY ALL
