-- Debit, credit and dividend position of each active holding in an active group at 2025-03-31.
WITH pt AS (SELECT groupid, tktno, tkt_suffix, MAX(installto) AS pt FROM receipts
            WHERE is_active = 1 AND date < DATE '2025-04-01' GROUP BY ALL),
hz AS (SELECT groupid, MAX(dividend_for) AS hz FROM auctions
       WHERE is_active = 1 AND auctiondate <= DATE '2025-03-31' GROUP BY ALL),
pz AS (SELECT b.groupid, b.tktno, b.tkt_suffix, arg_min(b.maxaucdisc, b.installno) AS disc
       FROM bids b JOIN auctions a ON a.id = b.auctionentryid AND a.auctiondate <= DATE '2025-03-31'
       WHERE b.is_prizedmember = 1 AND b.is_active = 1 GROUP BY ALL),
po AS (SELECT DISTINCT groupid, tktno, tkt_suffix FROM payouts WHERE is_active = 1 AND date < DATE '2025-04-01'),
kr AS (SELECT groupid, tktno, tkt_suffix, COUNT(*) AS n, arg_min(tkt_percentage, id) AS pct
       FROM tickets WHERE is_active = 1 AND groupid IN (SELECT id FROM chit_groups) GROUP BY ALL),
pre AS (SELECT pt.groupid, pt.tktno, pt.tkt_suffix, SUM(a.dividend) * kr.n * kr.pct * 0.01 AS prepaid
        FROM pt JOIN hz USING (groupid) JOIN kr USING (groupid, tktno, tkt_suffix)
        JOIN auctions a ON a.groupid = pt.groupid AND a.is_active = 1 AND a.dividend_for > hz.hz AND a.dividend_for <= pt.pt
        GROUP BY pt.groupid, pt.tktno, pt.tkt_suffix, kr.n, kr.pct),
tk AS (SELECT groupid, old_tktno, tkt_suffix, arg_min(id, id) AS t_id, arg_min(newmem_joiningdate, id) AS t_date
       FROM transfers WHERE is_active = 1 GROUP BY ALL),
j AS (SELECT groupid, old_tktno, tkt_suffix, newmember_id, arg_min(newmem_joiningdate, id) AS j_date
      FROM transfers WHERE is_active = 1 GROUP BY ALL),
ex AS (SELECT DISTINCT g.groupid, g.tktno, g.tkt_suffix FROM transfers x
       JOIN tickets g ON g.id = x.group_member_id AND g.active_tkt = 0
       WHERE x.is_active = 1 AND x.newmem_joiningdate >= DATE '2025-03-31'),
kept AS (
  SELECT h.* FROM tickets h
  LEFT JOIN tk ON tk.groupid = h.groupid AND tk.old_tktno = h.tktno AND tk.tkt_suffix = h.tkt_suffix
  LEFT JOIN j ON j.groupid = h.groupid AND j.old_tktno = h.tktno AND j.tkt_suffix = h.tkt_suffix AND j.newmember_id = h.memberid
  LEFT JOIN ex ON ex.groupid = h.groupid AND ex.tktno = h.tktno AND ex.tkt_suffix = h.tkt_suffix
  WHERE h.is_active = 1 AND h.groupid IN (SELECT id FROM chit_groups) AND CASE
    WHEN tk.t_date IS NULL AND ex.groupid IS NOT NULL THEN h.active_tkt = 0
    WHEN h.active_tkt = 0 AND tk.t_date IS NULL AND j.j_date IS NULL THEN false
    WHEN h.active_tkt = 0 AND tk.t_id IS NOT NULL AND tk.t_date <= DATE '2025-03-31' THEN false
    WHEN j.j_date IS NOT NULL THEN j.j_date <= DATE '2025-03-31'
    ELSE true END),
unc AS (
  SELECT k.groupid, k.tktno, k.tkt_suffix,
         COALESCE(SUM(a.dividend), 0) * arg_min(k.tkt_percentage, k.id) * 0.01 AS unclaimed
  FROM kept k JOIN auctions a ON a.groupid = k.groupid AND a.is_active = 1 AND a.auctiondate <= DATE '2025-03-31'
  WHERE NOT EXISTS (SELECT 1 FROM receipts r WHERE r.is_active = 1 AND r.groupid = k.groupid AND r.tktno = k.tktno
                      AND r.tkt_suffix = k.tkt_suffix AND r.installfrom <= a.dividend_for
                      AND r.installto >= a.dividend_for AND r.date < DATE '2025-04-01')
  GROUP BY ALL),
x AS (
  SELECT h.id, h.active_tkt, g.duration, g.emdue * h.tkt_percentage * 0.01 AS s, pt.pt, hz.hz, pz.disc,
         (po.groupid IS NOT NULL AND pz.disc IS NOT NULL) AS paid_out, pre.prepaid, unc.unclaimed
  FROM tickets h JOIN chit_groups g ON g.id = h.groupid AND g.is_active = 1
  LEFT JOIN pt ON pt.groupid = h.groupid AND pt.tktno = h.tktno AND pt.tkt_suffix = h.tkt_suffix
  LEFT JOIN hz ON hz.groupid = h.groupid
  LEFT JOIN pz ON pz.groupid = h.groupid AND pz.tktno = h.tktno AND pz.tkt_suffix = h.tkt_suffix
  LEFT JOIN po ON po.groupid = h.groupid AND po.tktno = h.tktno AND po.tkt_suffix = h.tkt_suffix
  LEFT JOIN pre ON pre.groupid = h.groupid AND pre.tktno = h.tktno AND pre.tkt_suffix = h.tkt_suffix
  LEFT JOIN unc ON unc.groupid = h.groupid AND unc.tktno = h.tktno AND unc.tkt_suffix = h.tkt_suffix
  WHERE h.is_active = 1 AND h.memberid IN (SELECT id FROM members)),
y AS (SELECT *, CASE WHEN pt > hz THEN hz ELSE pt END AS n FROM x)
SELECT id AS holding_id, active_tkt = 1 AS is_current, paid_out,
       CAST(CASE WHEN paid_out THEN s * (duration - n) WHEN active_tkt = 1 THEN disc END AS DECIMAL(38,4)) AS debit,
       CAST(CASE WHEN paid_out THEN 0 ELSE s * n END AS DECIMAL(38,4)) AS credit,
       CAST(CASE WHEN COALESCE(pt, 0) > COALESCE(hz, 0)
                 THEN (COALESCE(pt, 0) - COALESCE(hz, 0)) * s - COALESCE(prepaid, 0)
                 ELSE COALESCE(unclaimed, 0) END AS DECIMAL(38,4)) AS dividend
FROM y
