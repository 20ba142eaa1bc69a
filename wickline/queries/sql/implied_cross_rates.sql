WITH
${positive_hours},
quotes AS (
    SELECT currency_pair[1:3] AS base, currency_pair[4:6] AS quote, bar_time, close_price
    FROM positive_hours
    WHERE regexp_full_match(currency_pair, '[A-Z]{6}') AND base <> quote
),
dollar_values AS (
    SELECT
        if(base = 'USD', quote, base) AS currency,
        bar_time,
        if(base = 'USD', 1 / close_price::DOUBLE, close_price::DOUBLE) AS dollars
    FROM quotes
    WHERE 'USD' IN (base, quote)
    QUALIFY row_number() OVER (PARTITION BY currency, bar_time ORDER BY base = 'USD') = 1
)
SELECT
    b.currency AS base_currency,
    q.currency AS quote_currency,
    b.bar_time,
    b.dollars / q.dollars AS implied_close,
    direct.close_price AS quoted_close,
    direct.close_price / implied_close AS quote_ratio
FROM dollar_values AS b
JOIN dollar_values AS q ON q.bar_time = b.bar_time AND q.currency <> b.currency
LEFT JOIN quotes AS direct
    ON direct.base = b.currency AND direct.quote = q.currency AND direct.bar_time = b.bar_time
WHERE q.currency IN ('EUR', 'JPY', 'AUD', 'GBP', 'CAD')
