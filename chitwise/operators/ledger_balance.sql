-- Balance per holding key over distinct active ticket entries dated by 2025-03-31.
SELECT group_id, member_id, ticket_no, tkt_suffix AS ticket_suffix,
       CAST(SUM(COALESCE(credit, 0)) AS DECIMAL(38,2)) AS credit_total,
       CAST(SUM(COALESCE(debit, 0)) AS DECIMAL(38,2)) AS debit_total,
       CAST(SUM(COALESCE(credit, 0)) - SUM(COALESCE(debit, 0)) AS DECIMAL(38,2)) AS balance
FROM (SELECT DISTINCT * FROM ledger_entries) e
WHERE is_active = 1 AND group_id <> -1 AND transaction_date < DATE '2025-04-01'
GROUP BY group_id, member_id, ticket_no, tkt_suffix
