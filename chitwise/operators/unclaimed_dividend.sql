-- Dividend share on auctioned instalments no receipt covers, over holders on 2025-03-31.
WITH tk AS (SELECT groupid, old_tktno, tkt_suffix, arg_min(id, id) AS t_id, arg_min(newmem_joiningdate, id) AS t_date
            FROM transfers WHERE is_active = 1 GROUP BY ALL),
j AS (SELECT groupid, old_tktno, tkt_suffix, newmember_id, arg_min(newmem_joiningdate, id) AS j_date
      FROM transfers WHERE is_active = 1 GROUP BY ALL),
ex AS (SELECT DISTINCT g.groupid, g.tktno, g.tkt_suffix FROM transfers x
       JOIN tickets g ON g.id = x.group_member_id AND g.active_tkt = 0
       WHERE x.is_active = 1 AND x.newmem_joiningdate >= DATE '2025-03-31'),
kept AS (
  SELECT h.* FROM tickets h
  LEFT JOIN tk ON tk.groupid = h.groupid AND tk.old_tktno = h.tktno AND tk.tkt_suffix = h.tkt_suffix
  LEFT JOIN j ON j.groupid = h.groupid AND j.old_tktno = h.tktno AND j.tkt_suffix = h.tkt_suffix
             AND j.newmember_id = h.memberid
  LEFT JOIN ex ON ex.groupid = h.groupid AND ex.tktno = h.tktno AND ex.tkt_suffix = h.tkt_suffix
  WHERE h.is_active = 1 AND h.groupid IN (SELECT id FROM chit_groups) AND CASE
    WHEN tk.t_date IS NULL AND ex.groupid IS NOT NULL THEN h.active_tkt = 0
    WHEN h.active_tkt = 0 AND tk.t_date IS NULL AND j.j_date IS NULL THEN false
    WHEN h.active_tkt = 0 AND tk.t_id IS NOT NULL AND tk.t_date <= DATE '2025-03-31' THEN false
    WHEN j.j_date IS NOT NULL THEN j.j_date <= DATE '2025-03-31'
    ELSE true END),
pairs AS (
  SELECT k.groupid, k.tktno, k.tkt_suffix, k.id, a.dividend
  FROM kept k JOIN auctions a ON a.groupid = k.groupid AND a.is_active = 1 AND a.auctiondate <= DATE '2025-03-31'
  WHERE NOT EXISTS (SELECT 1 FROM receipts r WHERE r.is_active = 1 AND r.groupid = k.groupid AND r.tktno = k.tktno
                      AND r.tkt_suffix = k.tkt_suffix AND r.installfrom <= a.dividend_for
                      AND r.installto >= a.dividend_for AND r.date < DATE '2025-04-01')),
pct AS (SELECT groupid, tktno, tkt_suffix, arg_min(tkt_percentage, id) AS p FROM kept GROUP BY ALL)
SELECT p.groupid AS group_id, p.tktno AS ticket_no, p.tkt_suffix AS ticket_suffix,
       CAST(COALESCE(SUM(p.dividend), 0) * pct.p * 0.01 AS DECIMAL(38,4)) AS unclaimed
FROM pairs p JOIN pct USING (groupid, tktno, tkt_suffix)
GROUP BY p.groupid, p.tktno, p.tkt_suffix, pct.p
