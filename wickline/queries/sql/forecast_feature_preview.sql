WITH
${finite_hours},
bars AS (FROM finite_hours),
${indicators}
SELECT row_number() OVER (ORDER BY currency_pair, t) AS row_position, * EXCLUDE (t)
FROM indicators
ORDER BY row_position
LIMIT 20
