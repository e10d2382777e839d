-- Episode documents of shop.purchases: render each row, order by placed_at
-- (nulls last) then purchase_id, cut into segments of 1000 rows, and pack
-- lines greedily under a 24000-byte budget with a recursive CTE per segment.
WITH RECURSIVE
v AS (
    SELECT
        purchase_id,
        placed_at,
        CAST(purchase_id AS VARCHAR) AS k,
        strftime(timezone('UTC', placed_at), '%Y-%m-%dT%H:%M:%S.%gZ') AS iso,
        CAST(account_id AS VARCHAR) AS a,
        nullif(trim(regexp_replace(status, '[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+', ' ', 'g')), '') AS s,
        strftime(timezone('UTC', updated_at), '%Y-%m-%dT%H:%M:%S.%gZ') AS u,
        nullif(trim(regexp_replace(shipping_note, '[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+', ' ', 'g')), '') AS n0,
        CASE WHEN coupon IS NULL THEN NULL ELSE
            nullif(trim(regexp_replace(
                '{"code":' || coalesce(CAST(to_json(coupon.code) AS VARCHAR), 'null')
                || ',"percent":' || coalesce(regexp_replace(CAST(coupon.percent AS VARCHAR), '\.0$', ''), 'null')
                || ',"stackable":' || coalesce(CAST(coupon.stackable AS VARCHAR), 'null') || '}',
                '[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+', ' ', 'g')), '')
        END AS c0
    FROM purchases
),
t AS (
    SELECT *,
        CASE WHEN length(n0) > 400 THEN substr(n0, 1, 400) || '...' ELSE n0 END AS n,
        CASE WHEN length(c0) > 400 THEN substr(c0, 1, 400) || '...' ELSE c0 END AS c
    FROM v
),
l AS (
    SELECT *,
        concat_ws('; ', 'account_id: ' || a, 'status: ' || s, 'updated_at: ' || u, 'shipping_note: ' || n, 'coupon: ' || c) AS fields,
        'accounts/' || a AS links
    FROM t
),
lines AS (
    SELECT
        row_number() OVER (ORDER BY placed_at ASC NULLS LAST, purchase_id) AS row_no,
        iso,
        CASE WHEN iso IS NOT NULL THEN 'On ' || regexp_replace(replace(iso, 'T', ' '), '\.\d+Z$', 'Z') || ', ' ELSE '' END
            || 'purchases/' || k || ' was recorded'
            || CASE WHEN fields <> '' THEN ' with ' || fields ELSE '' END || '.'
            || CASE WHEN links IS NOT NULL THEN ' Belongs to ' || links || '.' ELSE '' END AS line
    FROM l
),
r AS (
    SELECT row_no, (row_no - 1) // 1000 AS segment, strlen(line) + 1 AS cost, line, iso FROM lines
),
walk(row_no, segment, doc_local, used) AS (
    SELECT row_no, segment, 0, cost FROM r WHERE (row_no - 1) % 1000 = 0
    UNION ALL
    SELECT r.row_no, r.segment,
        CASE WHEN walk.used + r.cost > 24000 THEN walk.doc_local + 1 ELSE walk.doc_local END,
        CASE WHEN walk.used + r.cost > 24000 THEN r.cost ELSE walk.used + r.cost END
    FROM walk JOIN r ON r.row_no = walk.row_no + 1 AND r.segment = walk.segment
),
docs AS (
    SELECT walk.segment, walk.doc_local, min(r.row_no) AS row_from, max(r.row_no) AS row_to, count(*) AS row_count,
        string_agg(r.line, chr(10) ORDER BY r.row_no) AS body, min(r.iso) AS event_start, max(r.iso) AS event_end
    FROM walk JOIN r USING (row_no)
    GROUP BY walk.segment, walk.doc_local
),
indexed AS (
    SELECT *, row_number() OVER (ORDER BY segment, doc_local) - 1 AS doc_index FROM docs
)
SELECT
    'pg::shop.purchases::episodes::' || lpad(CAST(doc_index AS VARCHAR), 5, '0') AS id,
    'shop.purchases (episodes ' || row_from || '-' || row_to || ').md' AS filename,
    '# shop.purchases - episodes ' || row_from || '-' || row_to || chr(10) || chr(10)
        || 'Time-ordered events from shop.purchases, a PostgreSQL table. Each line is one row identified by purchase_id.'
        || chr(10) || chr(10) || body || chr(10) AS text,
    row_from, row_to, row_count, event_start, event_end,
    ['pg::shop.purchases::table', 'pg::shop.accounts::table', 'pg::shop.purchase_lines::table'] AS relations
FROM indexed
