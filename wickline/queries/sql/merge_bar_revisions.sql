SELECT
    currency_pair, bar_time, open_price, high_price, low_price, close_price, volume, revision_id
FROM (FROM minute_bars UNION ALL BY NAME FROM bar_revisions)
WHERE bar_time IS NOT NULL
WINDOW w AS (PARTITION BY currency_pair, bar_time ORDER BY revision_id DESC NULLS LAST, bar_id DESC)
QUALIFY row_number() OVER w = 1 AND withdrawn IS NOT TRUE
