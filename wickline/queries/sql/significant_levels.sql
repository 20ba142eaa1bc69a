WITH
${finite_hours},
${frame_peaks},
-- Each flank lists the values from a peak outward.
flanked AS (
    SELECT
        currency_pair, bar_time, kind,
        [
            {
                'place': p.place,
                'flanks': [
                    list_reverse(x[greatest(p.place - 7, 1):p.place]), x[p.place:p.place + 7]
                ]
            }
            FOR p IN peaks IF p.size >= 3
        ] AS peaks
    FROM frame_peaks
),
chosen AS (
    SELECT
        currency_pair, bar_time, kind,
        [
            (p.place - 1)::INTEGER FOR p IN peaks
            IF list_min([
                f[1]::DOUBLE - list_min(f[:coalesce(list_position([v > f[1] FOR v IN f], true), 8)])
                FOR f IN p.flanks
            ]) >= 0.001
        ] AS indices
    FROM flanked
)
SELECT currency_pair, bar_time, p.indices AS peak_indices, d.indices AS dip_indices
FROM finite_hours
JOIN (FROM chosen WHERE kind = 'peak') AS p USING (currency_pair, bar_time)
JOIN (FROM chosen WHERE kind = 'dip') AS d USING (currency_pair, bar_time)
