-- Cash received 2025-01-01..2025-03-31 per ticket key, once per current-holder row.
SELECT r.groupid AS group_id, r.tktno AS ticket_no, r.tkt_suffix AS ticket_suffix,
       CAST(SUM(r.credit_value) AS DECIMAL(38,2)) AS paid
FROM (SELECT DISTINCT * FROM receipts) r
JOIN tickets t ON t.groupid = r.groupid AND t.tktno = r.tktno AND t.tkt_suffix = r.tkt_suffix
              AND t.active_tkt = 1
WHERE r.is_active = 1 AND r.date >= DATE '2025-01-01' AND r.date < DATE '2025-04-01'
GROUP BY ALL
