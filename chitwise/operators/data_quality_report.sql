-- Rows failing each data check per raw table, with the table's row count.
WITH ar AS (SELECT DISTINCT * FROM receipts WHERE is_active = 1),
ov AS (SELECT COUNT(DISTINCT a.id) AS n FROM ar a JOIN ar b ON a.groupid = b.groupid AND a.tktno = b.tktno
         AND a.tkt_suffix = b.tkt_suffix AND a.id <> b.id AND a.installfrom <= b.installto AND b.installfrom <= a.installto),
r AS (SELECT COUNT(*) AS total, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM receipts)) AS rep,
             SUM(CASE WHEN group_member_id IS NULL THEN 1 ELSE 0 END) AS mh FROM receipts),
l AS (SELECT COUNT(*) AS total, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM ledger_entries)) AS rep,
             SUM(CASE WHEN credit IS NULL OR debit IS NULL THEN 1 ELSE 0 END) AS ma,
             SUM(CASE WHEN entered_at > transaction_date + INTERVAL 7 DAY THEN 1 ELSE 0 END) AS le FROM ledger_entries),
m AS (SELECT COUNT(*) AS total, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM members)) - COUNT(DISTINCT id) AS sup FROM members),
t AS (SELECT COUNT(*) AS total, SUM(CASE WHEN memberid NOT IN (SELECT id FROM members WHERE id IS NOT NULL) THEN 1 ELSE 0 END) AS orph FROM tickets),
e AS (SELECT COUNT(*) AS total, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM estimates)) AS rep FROM estimates),
b AS (SELECT COUNT(*) AS total, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bids)) AS rep FROM bids)
SELECT 'receipts' AS table_name, 'exact_repeat' AS check_name, CAST(rep AS BIGINT) AS failing, CAST(total AS BIGINT) AS total_rows FROM r
UNION ALL SELECT 'receipts', 'missing_holding', CAST(COALESCE(mh, 0) AS BIGINT), CAST(total AS BIGINT) FROM r
UNION ALL SELECT 'receipts', 'overlap', CAST(ov.n AS BIGINT), CAST(r.total AS BIGINT) FROM r, ov
UNION ALL SELECT 'ledger_entries', 'exact_repeat', CAST(rep AS BIGINT), CAST(total AS BIGINT) FROM l
UNION ALL SELECT 'ledger_entries', 'missing_amount', CAST(COALESCE(ma, 0) AS BIGINT), CAST(total AS BIGINT) FROM l
UNION ALL SELECT 'ledger_entries', 'late_entry', CAST(COALESCE(le, 0) AS BIGINT), CAST(total AS BIGINT) FROM l
UNION ALL SELECT 'members', 'superseded', CAST(sup AS BIGINT), CAST(total AS BIGINT) FROM m
UNION ALL SELECT 'tickets', 'orphan_member', CAST(COALESCE(orph, 0) AS BIGINT), CAST(total AS BIGINT) FROM t
UNION ALL SELECT 'estimates', 'exact_repeat', CAST(rep AS BIGINT), CAST(total AS BIGINT) FROM e
UNION ALL SELECT 'bids', 'exact_repeat', CAST(rep AS BIGINT), CAST(total AS BIGINT) FROM b
