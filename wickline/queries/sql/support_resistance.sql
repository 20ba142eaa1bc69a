WITH
${finite_hours},
${frame_peaks},
chosen AS (
    SELECT currency_pair, bar_time, kind, [(p.place - 1)::INTEGER FOR p IN peaks] AS indices
    FROM frame_peaks
)
SELECT
    currency_pair,
    bar_time,
    greatest(open_price, close_price) AS upper_bound,
    least(open_price, close_price) AS lower_bound,
    p.indices AS peak_indices,
    d.indices AS dip_indices
FROM finite_hours
JOIN (FROM chosen WHERE kind = 'peak') AS p USING (currency_pair, bar_time)
JOIN (FROM chosen WHERE kind = 'dip') AS d USING (currency_pair, bar_time)
