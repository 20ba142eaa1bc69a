WITH split AS (
    SELECT
        row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
),
numbered AS (
    SELECT row_no, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM split
),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS line_key
    FROM numbered
),
repeated AS (
    SELECT line_key, max(doc_id) AS owner
    FROM (SELECT DISTINCT line_key, doc_id FROM keyed WHERE length(line_key) >= 20)
    GROUP BY line_key
    HAVING count(*) >= 3
),
judged AS (
    SELECT keyed.*, repeated.line_key IS NOT NULL AND doc_id IS DISTINCT FROM owner AS dropped
    FROM keyed LEFT JOIN repeated ON keyed.line_key = repeated.line_key
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged
GROUP BY row_no, doc_id
