WITH
${finite_minutes},
source AS (FROM finite_minutes),
resolutions AS (SELECT unnest([15, 30, 60, 1440]) AS resolution_minutes),
${resampled}
SELECT * EXCLUDE (t) FROM resampled
