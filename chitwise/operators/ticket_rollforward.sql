-- Dues added 2025-01-01..2025-03-31, opening arrears, cash, pending dividend and closing
-- balance per current holding (net of dividends).
WITH p AS (SELECT groupid, tktno, tkt_suffix, arg_min(tkt_percentage, id) AS pct FROM tickets WHERE active_tkt = 1 GROUP BY ALL),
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
x AS (
  SELECT h.id,
         COALESCE((added.e - added.d) * p.pct * 0.01, 0) AS added,
         COALESCE((prev.e - prev.d) * p.pct * 0.01, 0) AS prev_bal,
         COALESCE(paid.c, 0) AS paid,
         COALESCE(pend.d * p.pct * 0.01, 0) AS dividend
  FROM tickets h JOIN chit_groups g ON g.id = h.groupid AND g.is_active = 1
  LEFT JOIN p ON p.groupid = h.groupid AND p.tktno = h.tktno AND p.tkt_suffix = h.tkt_suffix
  LEFT JOIN added ON added.groupid = h.groupid AND added.tktno = h.tktno AND added.tkt_suffix = h.tkt_suffix
  LEFT JOIN prev ON prev.groupid = h.groupid AND prev.tktno = h.tktno AND prev.tkt_suffix = h.tkt_suffix
  LEFT JOIN paid ON paid.groupid = h.groupid AND paid.tktno = h.tktno AND paid.tkt_suffix = h.tkt_suffix
  LEFT JOIN pend ON pend.groupid = h.groupid AND pend.tktno = h.tktno AND pend.tkt_suffix = h.tkt_suffix
  WHERE h.active_tkt = 1 AND h.is_active = 1 AND h.memberid IN (SELECT id FROM members))
SELECT id AS holding_id, CAST(added AS DECIMAL(38,4)) AS added, CAST(prev_bal AS DECIMAL(38,4)) AS prev_bal,
       CAST(paid AS DECIMAL(38,2)) AS paid, CAST(dividend AS DECIMAL(38,4)) AS dividend,
       CAST(GREATEST(CAST(added AS DECIMAL(38,4)) + CAST(prev_bal AS DECIMAL(38,4)) - CAST(paid AS DECIMAL(38,2)), 0) AS DECIMAL(38,4)) AS balance
FROM x
