-- Member-level balances by 2025-03-31 of active members with a started ticket, per active area.
WITH m AS (SELECT * FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM members) x WHERE rn = 1),
q AS (SELECT m.id, m.area_id FROM m WHERE m.is_active = 1 AND m.id IN (
        SELECT t.memberid FROM tickets t WHERE t.active_tkt = 1 AND t.is_active = 1
          AND t.groupid IN (SELECT groupid FROM estimates WHERE auctiondate <= DATE '2025-03-31'))),
b AS (SELECT member_id, SUM(COALESCE(credit, 0)) - SUM(COALESCE(debit, 0)) AS bal
      FROM (SELECT DISTINCT * FROM ledger_entries) e
      WHERE is_active = 1 AND group_id = -1 AND transaction_date < DATE '2025-04-01'
      GROUP BY member_id),
pa AS (SELECT q.area_id, SUM(COALESCE(b.bal, 0)) AS others,
              SUM(CASE WHEN b.bal < 0 THEN -b.bal ELSE 0 END) AS debit_others
       FROM q LEFT JOIN b ON b.member_id = q.id GROUP BY q.area_id)
SELECT a.id AS area_id, CAST(COALESCE(pa.others, 0) AS DECIMAL(38,2)) AS others,
       CAST(COALESCE(pa.debit_others, 0) AS DECIMAL(38,2)) AS debit_others
FROM areas a LEFT JOIN pa ON pa.area_id = a.id
WHERE a.is_active = 1
