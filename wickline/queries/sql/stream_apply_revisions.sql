SELECT
    currency_pair, bar_time, revision_id,
    r.withdrawn IS TRUE AS withdrawn,
    CASE WHEN r.withdrawn IS NOT TRUE THEN open_price END AS open_price,
    CASE WHEN r.withdrawn IS NOT TRUE THEN high_price END AS high_price,
    CASE WHEN r.withdrawn IS NOT TRUE THEN low_price END AS low_price,
    CASE WHEN r.withdrawn IS NOT TRUE THEN close_price END AS close_price,
    CASE WHEN r.withdrawn IS NOT TRUE THEN volume END AS volume,
    count(DISTINCT revision_id) OVER w AS revision_count
FROM bar_revisions AS r
WHERE bar_time IS NOT NULL
WINDOW w AS (PARTITION BY currency_pair, bar_time)
QUALIFY row_number() OVER (w ORDER BY revision_id DESC) = 1
