-- Month-end running balance of each member over all its distinct active entries.
SELECT member_id, month, CAST(c AS DECIMAL(38,2)) AS month_credit, CAST(d AS DECIMAL(38,2)) AS month_debit,
       CAST(SUM(c - d) OVER (PARTITION BY member_id ORDER BY month) AS DECIMAL(38,2)) AS balance
FROM (SELECT member_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
             SUM(COALESCE(credit, 0)) AS c, SUM(COALESCE(debit, 0)) AS d
      FROM (SELECT DISTINCT * FROM ledger_entries) e WHERE is_active = 1 GROUP BY 1, 2) x
