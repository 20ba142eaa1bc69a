WITH
revised AS (
    FROM (FROM minute_bars UNION ALL BY NAME FROM bar_revisions)
    WINDOW w AS (
        PARTITION BY currency_pair, bar_time ORDER BY revision_id DESC NULLS LAST, bar_id DESC
    )
    QUALIFY row_number() OVER w = 1 AND withdrawn IS NOT TRUE
),
source AS (
    WITH
    minute_bars AS (FROM revised),
    ${finite_minutes}
    FROM finite_minutes
),
resolutions AS (SELECT 60 AS resolution_minutes),
${resampled},
bars AS (FROM resampled),
${indicators}
SELECT * EXCLUDE (resolution_minutes, t) FROM indicators
