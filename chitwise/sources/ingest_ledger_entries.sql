-- Distinct valid ledger entries with amounts filled.
SELECT DISTINCT id, group_id, member_id, ticket_no, tkt_suffix, group_member_id, upper(trim(entry_type)) AS entry_type,
       inst_no, COALESCE(credit, 0) AS credit, COALESCE(debit, 0) AS debit, transaction_date, is_active = 1 AS is_active,
       narration, entered_at, group_id = -1 AS member_level
FROM ledger_entries
WHERE id IS NOT NULL AND group_id IS NOT NULL AND member_id IS NOT NULL AND transaction_date IS NOT NULL
  AND COALESCE(credit, 0) >= 0 AND COALESCE(debit, 0) >= 0 AND NOT (COALESCE(credit, 0) = 0 AND COALESCE(debit, 0) = 0)
  AND NOT (group_id <> -1 AND (ticket_no IS NULL OR tkt_suffix IS NULL))
