-- Late fees collected per current holding by 2025-03-31.
WITH f AS (SELECT group_id, member_id, ticket_no, tkt_suffix, SUM(COALESCE(credit, 0)) AS p
           FROM (SELECT DISTINCT * FROM ledger_entries) e
           WHERE is_active = 1 AND entry_type = 'LATE_FEE' AND transaction_date < DATE '2025-04-01' GROUP BY ALL)
SELECT t.id AS holding_id, CAST(COALESCE(f.p, 0) AS DECIMAL(38,2)) AS paid_interest
FROM tickets t LEFT JOIN f ON f.group_id = t.groupid AND f.member_id = t.memberid AND f.ticket_no = t.tktno
                          AND f.tkt_suffix = t.tkt_suffix
WHERE t.active_tkt = 1 AND t.is_active = 1
