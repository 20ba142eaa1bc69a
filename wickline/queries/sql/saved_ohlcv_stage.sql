WITH
${finite_minutes},
span AS (SELECT 1800 AS seconds),
${rolling}
SELECT bar_id, 30 AS resolution_minutes, * EXCLUDE (bar_id) FROM rolling
