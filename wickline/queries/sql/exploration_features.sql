WITH
${finite_hours},
bars AS (FROM finite_hours),
${indicators}
SELECT * EXCLUDE (t, sma_1_day, ema_1_day, volatility_1_day) FROM indicators
