-- Receipts and ledger entries keyed in more than 7 days after their business date.
SELECT 'receipts' AS source, id, date AS business_ts, entered_at,
       CAST(trunc(epoch(entered_at - date) / 86400) AS INTEGER) AS lag_days
FROM (SELECT DISTINCT * FROM receipts) r WHERE entered_at > date + INTERVAL 7 DAY
UNION ALL
SELECT 'ledger_entries', id, transaction_date, entered_at,
       CAST(trunc(epoch(entered_at - transaction_date) / 86400) AS INTEGER)
FROM (SELECT DISTINCT * FROM ledger_entries) e WHERE entered_at > transaction_date + INTERVAL 7 DAY
