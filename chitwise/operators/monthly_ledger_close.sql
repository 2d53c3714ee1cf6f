-- Entries, opening, regular, late and closing amounts per running account and posting month.
WITH e AS (
  SELECT group_id, member_id, ticket_no, tkt_suffix AS ticket_suffix,
         CAST(date_trunc('month', transaction_date) AS DATE) AS own, CAST(date_trunc('month', entered_at) AS DATE) AS keyed,
         COALESCE(credit, 0) - COALESCE(debit, 0) AS amount
  FROM (SELECT DISTINCT * FROM ledger_entries) WHERE is_active = 1),
m AS (
  SELECT group_id, member_id, ticket_no, ticket_suffix, GREATEST(own, keyed) AS month, COUNT(*) AS entries,
         SUM(CASE WHEN GREATEST(own, keyed) = own THEN amount ELSE 0 END) AS regular,
         SUM(CASE WHEN GREATEST(own, keyed) = own THEN 0 ELSE amount END) AS adjustment
  FROM e GROUP BY 1, 2, 3, 4, 5),
c AS (
  SELECT *, SUM(regular + adjustment) OVER (PARTITION BY group_id, member_id, ticket_no, ticket_suffix ORDER BY month) AS closing FROM m)
SELECT group_id, member_id, ticket_no, ticket_suffix, month, entries, CAST(closing - regular - adjustment AS DECIMAL(38,2)) AS opening,
       CAST(regular AS DECIMAL(38,2)) AS regular, CAST(adjustment AS DECIMAL(38,2)) AS adjustment, CAST(closing AS DECIMAL(38,2)) AS closing
FROM c
