-- Receipts, prize payments and account entries of each ticket in order, with running totals.
WITH t AS (
  SELECT groupid AS group_id, tktno AS ticket_no, tkt_suffix AS ticket_suffix, date AS entry_time, 'receipt' AS source, id AS entry_id,
         NULL::INTEGER AS inst, credit_value AS amount, remarks AS note
  FROM (SELECT DISTINCT * FROM receipts) WHERE is_active = 1
  UNION ALL
  SELECT groupid, tktno, tkt_suffix, date, 'payout', NULL, installment_no, debit_value, NULL FROM (SELECT DISTINCT * FROM payouts) WHERE is_active = 1
  UNION ALL
  SELECT group_id, ticket_no, tkt_suffix, transaction_date, 'account', id, NULL, COALESCE(credit, 0) - COALESCE(debit, 0), narration
  FROM (SELECT DISTINCT * FROM ledger_entries) WHERE is_active = 1 AND group_id <> -1)
SELECT group_id, ticket_no, ticket_suffix, ROW_NUMBER() OVER w AS seq, entry_time, source, entry_id, CAST(amount AS DECIMAL(38,2)) AS amount, note,
       CAST(SUM(CASE WHEN source = 'receipt' THEN amount ELSE 0 END) OVER w AS DECIMAL(38,2)) AS paid_in,
       CAST(SUM(CASE WHEN source = 'payout' THEN amount ELSE 0 END) OVER w AS DECIMAL(38,2)) AS paid_out,
       CAST(SUM(CASE WHEN source = 'account' THEN amount ELSE 0 END) OVER w AS DECIMAL(38,2)) AS account_balance
FROM t
WINDOW w AS (PARTITION BY group_id, ticket_no, ticket_suffix ORDER BY entry_time, source, entry_id, inst, amount
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
