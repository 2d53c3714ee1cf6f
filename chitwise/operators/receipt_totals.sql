-- Cash, highest instalment covered and count per ticket key, receipts dated by 2025-03-31.
SELECT groupid AS group_id, tktno AS ticket_no, tkt_suffix AS ticket_suffix,
       CAST(SUM(credit_value) AS DECIMAL(38,2)) AS cash,
       MAX(installto) AS paid_through,
       COUNT(*) AS receipt_count
FROM (SELECT DISTINCT * FROM receipts) r
WHERE is_active = 1 AND date < DATE '2025-04-01'
GROUP BY groupid, tktno, tkt_suffix
