-- Finished / Prized / Not Prized per current holding at 2025-03-31.
WITH pend AS (
  SELECT t.groupid, t.tktno, t.tkt_suffix, MAX(a.installno) AS max_inst
  FROM tickets t JOIN auctions a ON a.groupid = t.groupid AND a.is_active = 1 AND a.auctiondate <= DATE '2025-03-31'
  WHERE t.active_tkt = 1
    AND NOT EXISTS (SELECT 1 FROM receipts r WHERE r.is_active = 1 AND r.groupid = t.groupid AND r.tktno = t.tktno
                      AND r.tkt_suffix = t.tkt_suffix AND r.installfrom <= a.installno
                      AND r.installto >= a.installno AND r.date < DATE '2025-04-01')
  GROUP BY ALL),
won AS (SELECT DISTINCT b.groupid, b.tktno, b.tkt_suffix FROM bids b
        JOIN auctions a ON a.id = b.auctionentryid AND a.auctiondate <= DATE '2025-03-31'
        WHERE b.is_prizedmember = 1 AND b.is_active = 1)
SELECT h.id AS holding_id,
       CASE WHEN pend.max_inst = g.duration THEN 'Finished'
            WHEN won.groupid IS NOT NULL THEN 'Prized' ELSE 'Not Prized' END AS status
FROM tickets h JOIN chit_groups g ON g.id = h.groupid AND g.is_active = 1
LEFT JOIN pend ON pend.groupid = h.groupid AND pend.tktno = h.tktno AND pend.tkt_suffix = h.tkt_suffix
LEFT JOIN won ON won.groupid = h.groupid AND won.tktno = h.tktno AND won.tkt_suffix = h.tkt_suffix
WHERE h.active_tkt = 1 AND h.is_active = 1 AND h.memberid IN (SELECT id FROM members)
