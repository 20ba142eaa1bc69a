WITH
${finite_hours},
bars AS (FROM finite_hours),
${history_levels},
bounded AS (
    SELECT
        l.*,
        coalesce(max(s.bar_time) FILTER (s.bar_time < level_time), '-infinity') AS higher_before,
        coalesce(min(s.bar_time) FILTER (s.bar_time > level_time), 'infinity') AS higher_after
    FROM history_levels AS l
    LEFT JOIN sides AS s
        ON s.currency_pair = l.currency_pair AND s.sign = l.sign AND s.price > l.price
    GROUP BY ALL
)
SELECT
    l.currency_pair, l.level_kind, level_time, level_price, plateau_size,
    any_value(l.price)::DOUBLE - greatest(
        min(s.price) FILTER (s.bar_time < level_time), min(s.price) FILTER (s.bar_time > level_time)
    ) AS prominence
FROM bounded AS l
JOIN sides AS s
    ON s.currency_pair = l.currency_pair AND s.sign = l.sign
    AND s.bar_time > higher_before AND s.bar_time < higher_after
GROUP BY ALL
