WITH
${finite_minutes},
source AS (FROM finite_minutes WHERE epoch(received_at) - t <= 7200),
resolutions AS (SELECT 15 AS resolution_minutes),
${resampled}
SELECT * EXCLUDE (resolution_minutes, t) FROM resampled
