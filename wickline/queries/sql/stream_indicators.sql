WITH
${finite_hours},
bars AS (SELECT DISTINCT * FROM finite_hours),
${indicators}
SELECT currency_pair, bar_time, sma_1_day, ema_1_day, volatility_1_day FROM indicators
