-- Net dues auctioned before 2025-01-01 and not covered by an active receipt dated before it.
WITH c AS (
  SELECT t.groupid, t.tktno, t.tkt_suffix, SUM(t.emdue) AS e, SUM(COALESCE(b.dividend, 0)) AS d
  FROM tickets t
  JOIN auctions a ON a.groupid = t.groupid AND a.is_active = 1 AND a.auctiondate < DATE '2025-01-01'
  LEFT JOIN auctions b ON b.groupid = a.groupid AND b.dividend_for = a.installno AND b.is_active = 1
  WHERE t.active_tkt = 1
    AND NOT EXISTS (SELECT 1 FROM receipts r WHERE r.is_active = 1 AND r.groupid = t.groupid
                      AND r.tktno = t.tktno AND r.tkt_suffix = t.tkt_suffix
                      AND r.installfrom <= a.installno AND r.installto >= a.installno
                      AND r.date < DATE '2025-01-01')
  GROUP BY t.groupid, t.tktno, t.tkt_suffix),
p AS (SELECT groupid, tktno, tkt_suffix, arg_min(tkt_percentage, id) AS pct
      FROM tickets WHERE active_tkt = 1 GROUP BY ALL)
SELECT c.groupid AS group_id, c.tktno AS ticket_no, c.tkt_suffix AS ticket_suffix,
       CAST((c.e - c.d) * p.pct * 0.01 AS DECIMAL(38,4)) AS arrears,
       CAST(c.d * p.pct * 0.01 AS DECIMAL(38,4)) AS dividend
FROM c JOIN p USING (groupid, tktno, tkt_suffix)
