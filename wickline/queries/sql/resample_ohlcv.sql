WITH
${finite_minutes},
source AS (FROM finite_minutes),
resolutions AS (SELECT 60 AS resolution_minutes),
${resampled}
SELECT * EXCLUDE (resolution_minutes, t) FROM resampled
