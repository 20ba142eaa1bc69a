WITH
${finite_hours},
${frame_peaks},
chosen AS (SELECT * EXCLUDE (x, peaks), [x[p.place] FOR p IN peaks] AS prices FROM frame_peaks)
SELECT DISTINCT
    currency_pair,
    bar_time,
    close_price,
    list_max([-v FOR v IN d.prices IF -v < close_price]) AS support_price,
    list_min([v FOR v IN p.prices IF v > close_price]) AS resistance_price
FROM finite_hours
JOIN (FROM chosen WHERE kind = 'peak') AS p USING (currency_pair, bar_time)
JOIN (FROM chosen WHERE kind = 'dip') AS d USING (currency_pair, bar_time)
