SELECT
    file_path,
    string_split(file_path, '/')[-1] AS file_name,
    string_split(file_name, '.')[1] AS stem,
    string_split(file_name, '.')[-1] AS extension,
    octet_length(file_bytes) AS size_bytes,
    [
        pair FOR pair IN ['EURUSD', 'USDJPY', 'AUDUSD', 'GBPUSD', 'USDCAD']
        IF contains(lower(string_split(file_path, '/')[-1]), lower(pair))
    ][1] AS currency_pair,
    CASE
        WHEN currency_pair IS NULL THEN 'skipped'
        WHEN extension IN ('csv', 'xlsx') THEN extension
        ELSE 'rejected'
    END AS outcome
FROM landing_files
WHERE starts_with(file_path, 'BRONZE/')
