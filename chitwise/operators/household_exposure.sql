-- What households still owe on tickets that won their prize by 2025-03-31.
WITH RECURSIVE k AS (
  SELECT DISTINCT id, CASE WHEN length(d) > 10 THEN right(d, 10) ELSE d END AS phone
  FROM (SELECT id, regexp_replace(mapped_phone, '[^0-9]', '', 'g') AS d FROM members) WHERE length(d) >= 8),
-- Members that a chain of shared phones leads to.
r(id, other) AS (SELECT id, id FROM k UNION SELECT r.id, b.id FROM r JOIN k a ON a.id = r.other JOIN k b ON b.phone = a.phone),
home AS (SELECT id, MIN(other) AS household FROM r GROUP BY 1),
w AS (SELECT DISTINCT b.groupid, b.tktno, b.tkt_suffix FROM bids b JOIN auctions a ON a.id = b.auctionentryid AND a.is_active = 1 AND a.auctiondate <= DATE '2025-03-31'
      WHERE b.is_prizedmember = 1 AND b.is_active = 1),
h AS (SELECT t.* FROM tickets t JOIN chit_groups g ON g.id = t.groupid AND g.is_finished = 0 JOIN w USING (groupid, tktno, tkt_suffix)
      WHERE t.active_tkt = 1 AND t.is_active = 1),
e AS (SELECT DISTINCT groupid, Instno, auctiondate, dueamount FROM estimates),
o AS (
  SELECT h.id, SUM(CASE WHEN e.auctiondate <= DATE '2025-03-31' THEN COALESCE(e.dueamount, 0) * h.tkt_percentage * 0.01 ELSE 0 END) AS overdue,
         SUM(CASE WHEN e.auctiondate <= DATE '2025-03-31' THEN 0 ELSE COALESCE(e.dueamount, 0) * h.tkt_percentage * 0.01 END) AS to_come
  FROM h JOIN e ON e.groupid = h.groupid
  WHERE NOT EXISTS (SELECT 1 FROM receipts x WHERE x.is_active = 1 AND x.groupid = h.groupid AND x.tktno = h.tktno AND x.tkt_suffix = h.tkt_suffix
                      AND x.date < DATE '2025-04-01' AND e.Instno BETWEEN x.installfrom AND x.installto) GROUP BY 1),
s AS (
  SELECT COALESCE(home.household, h.memberid) AS household_id, COUNT(DISTINCT h.memberid) AS members, COUNT(*) AS holdings,
         CAST(COALESCE(SUM(o.overdue), 0) AS DECIMAL(38,4)) AS overdue, CAST(COALESCE(SUM(o.to_come), 0) AS DECIMAL(38,4)) AS to_come
  FROM h LEFT JOIN o ON o.id = h.id LEFT JOIN home ON home.id = h.memberid GROUP BY 1)
SELECT *, CAST(overdue + to_come AS DECIMAL(38,4)) AS exposure, CAST(overdue + to_come AS DOUBLE) / CAST(SUM(overdue + to_come) OVER () AS DOUBLE) AS book_share FROM s
