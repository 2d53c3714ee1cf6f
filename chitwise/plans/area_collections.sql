-- Collections per active area for 2025-01-01..2025-03-31 (net of dividends).
WITH m AS (SELECT * FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM members) x WHERE rn = 1),
p AS (SELECT groupid, tktno, tkt_suffix, arg_min(tkt_percentage, id) AS pct FROM tickets WHERE active_tkt = 1 GROUP BY ALL),
added AS (
  SELECT t.groupid, t.tktno, t.tkt_suffix, SUM(t.emdue) AS e, SUM(COALESCE(b.dividend, 0)) AS d
  FROM tickets t JOIN auctions a ON a.groupid = t.groupid AND a.is_active = 1
                  AND a.auctiondate BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
  LEFT JOIN auctions b ON b.groupid = a.groupid AND b.dividend_for = a.installno AND b.is_active = 1
  WHERE t.active_tkt = 1 GROUP BY ALL),
prev AS (
  SELECT t.groupid, t.tktno, t.tkt_suffix, SUM(t.emdue) AS e, SUM(COALESCE(b.dividend, 0)) AS d
  FROM tickets t JOIN auctions a ON a.groupid = t.groupid AND a.is_active = 1 AND a.auctiondate < DATE '2025-01-01'
  LEFT JOIN auctions b ON b.groupid = a.groupid AND b.dividend_for = a.installno AND b.is_active = 1
  WHERE t.active_tkt = 1
    AND NOT EXISTS (SELECT 1 FROM receipts r WHERE r.is_active = 1 AND r.groupid = t.groupid AND r.tktno = t.tktno
                      AND r.tkt_suffix = t.tkt_suffix AND r.installfrom <= a.installno
                      AND r.installto >= a.installno AND r.date < DATE '2025-01-01')
  GROUP BY ALL),
pend AS (
  SELECT t.groupid, t.tktno, t.tkt_suffix, SUM(COALESCE(b.dividend, 0)) AS d
  FROM tickets t JOIN auctions a ON a.groupid = t.groupid AND a.is_active = 1 AND a.auctiondate <= DATE '2025-03-31'
  LEFT JOIN auctions b ON b.groupid = a.groupid AND b.dividend_for = a.installno AND b.is_active = 1
  WHERE t.active_tkt = 1
    AND NOT EXISTS (SELECT 1 FROM receipts r WHERE r.is_active = 1 AND r.groupid = t.groupid AND r.tktno = t.tktno
                      AND r.tkt_suffix = t.tkt_suffix AND r.installfrom <= a.installno
                      AND r.installto >= a.installno AND r.date < DATE '2025-04-01')
  GROUP BY ALL),
paid AS (
  SELECT r.groupid, r.tktno, r.tkt_suffix, SUM(r.credit_value) AS c
  FROM (SELECT DISTINCT * FROM receipts) r
  JOIN tickets t ON t.groupid = r.groupid AND t.tktno = r.tktno AND t.tkt_suffix = r.tkt_suffix AND t.active_tkt = 1
  WHERE r.is_active = 1 AND r.date >= DATE '2025-01-01' AND r.date < DATE '2025-04-01' GROUP BY ALL),
lb AS (
  SELECT group_id, member_id, ticket_no, tkt_suffix,
         SUM(COALESCE(credit, 0)) - SUM(COALESCE(debit, 0)) AS rb,
         SUM(CASE WHEN transaction_date < DATE '2025-04-01' THEN COALESCE(credit, 0) - COALESCE(debit, 0) ELSE 0 END) AS rbv
  FROM (SELECT DISTINCT * FROM ledger_entries) e WHERE is_active = 1 AND group_id <> -1 GROUP BY ALL),
x AS (
  SELECT h.id, m.area_id,
         CAST(COALESCE((added.e - added.d) * p.pct * 0.01, 0) AS DECIMAL(38,4)) AS added,
         CAST(COALESCE((prev.e - prev.d) * p.pct * 0.01, 0) AS DECIMAL(38,4)) AS prev_bal,
         CAST(COALESCE(paid.c, 0) AS DECIMAL(38,2)) AS paid,
         COALESCE(pend.d * p.pct * 0.01, 0) AS dividend,
         COALESCE(lb.rb, 0) AS rb, COALESCE(lb.rbv, 0) AS rbv
  FROM tickets h JOIN chit_groups g ON g.id = h.groupid AND g.is_active = 1
  JOIN m ON m.id = h.memberid AND m.is_active = 1
  LEFT JOIN p ON p.groupid = h.groupid AND p.tktno = h.tktno AND p.tkt_suffix = h.tkt_suffix
  LEFT JOIN added ON added.groupid = h.groupid AND added.tktno = h.tktno AND added.tkt_suffix = h.tkt_suffix
  LEFT JOIN prev ON prev.groupid = h.groupid AND prev.tktno = h.tktno AND prev.tkt_suffix = h.tkt_suffix
  LEFT JOIN paid ON paid.groupid = h.groupid AND paid.tktno = h.tktno AND paid.tkt_suffix = h.tkt_suffix
  LEFT JOIN pend ON pend.groupid = h.groupid AND pend.tktno = h.tktno AND pend.tkt_suffix = h.tkt_suffix
  LEFT JOIN lb ON lb.group_id = h.groupid AND lb.member_id = h.memberid AND lb.ticket_no = h.tktno AND lb.tkt_suffix = h.tkt_suffix
  WHERE h.active_tkt = 1 AND h.is_active = 1),
pa AS (SELECT area_id, SUM(added) AS added, SUM(prev_bal) AS prev_bal, SUM(paid) AS paid,
              SUM(GREATEST(added + prev_bal - paid, 0)) AS balance, SUM(dividend) AS dividend,
              SUM(rb) AS rb, SUM(rbv) AS rbv FROM x GROUP BY area_id)
SELECT a.id AS area_id, a.areaname AS area_name,
       CAST(COALESCE(pa.added, 0) AS DECIMAL(38,4)) AS added, CAST(COALESCE(pa.prev_bal, 0) AS DECIMAL(38,4)) AS prev_bal,
       CAST(COALESCE(pa.paid, 0) AS DECIMAL(38,2)) AS paid, CAST(COALESCE(pa.balance, 0) AS DECIMAL(38,4)) AS balance,
       CAST(COALESCE(pa.dividend, 0) AS DECIMAL(38,4)) AS dividend, CAST(COALESCE(pa.rb, 0) AS DECIMAL(38,2)) AS running_bal,
       CAST(COALESCE(pa.rbv, 0) AS DECIMAL(38,2)) AS running_bal_value, b.name AS branch_name
FROM areas a LEFT JOIN branches b ON b.id = a.branch_id LEFT JOIN pa ON pa.area_id = a.id
WHERE a.is_active = 1
