WITH
${finite_minutes},
span AS (SELECT 900 AS seconds),
${rolling}
SELECT * FROM rolling
