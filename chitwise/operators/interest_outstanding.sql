-- Late interest charged (2025-03-31, now 2025-06-30) less late fees collected, per current holding.
WITH w AS (
  SELECT b.groupid, b.tktno, b.tkt_suffix, MIN(b.installno) AS w
  FROM bids b JOIN auctions a ON a.id = b.auctionentryid AND a.is_active = 1
  WHERE b.is_prizedmember = 1 AND b.is_active = 1 GROUP BY ALL),
c AS (
  SELECT h.id, a.auctiondate, r.date AS r_date, r.installto, w.w, g.amount, g.duration,
         h.tkt_percentage AS pct, COALESCE(h.pm_late_fee_perc, 0) AS pm, COALESCE(h.npm_late_fee_perc, 0) AS npm
  FROM tickets h
  JOIN chit_groups g ON g.id = h.groupid
  JOIN auctions a ON a.groupid = h.groupid AND a.is_active = 1 AND a.auctiondate <= DATE '2025-03-31'
  LEFT JOIN receipts r ON r.groupid = h.groupid AND r.tktno = h.tktno AND r.tkt_suffix = h.tkt_suffix
                      AND r.installfrom <= a.installno AND r.installto >= a.installno AND r.is_active = 1
  LEFT JOIN w ON w.groupid = h.groupid AND w.tktno = h.tktno AND w.tkt_suffix = h.tkt_suffix
  WHERE h.active_tkt = 1 AND h.is_active = 1),
d AS (SELECT *, (w IS NOT NULL AND (r_date IS NULL OR w < installto)) AS prized FROM c),
e AS (SELECT *, CAST(trunc(epoch(COALESCE(r_date, CASE WHEN prized THEN TIMESTAMP '2025-03-31 00:00:00'
                                                      ELSE TIMESTAMP '2025-06-30 00:00:00' END)
                                - CAST(auctiondate AS TIMESTAMP)) / 86400) AS BIGINT) AS days FROM d),
f AS (SELECT id, days, CAST(CAST(amount AS DECIMAL(38,2)) * pct * (CASE WHEN prized THEN pm ELSE npm END) * 1000000 AS HUGEINT) * days AS n,
             CAST(duration AS HUGEINT) * 36500000000 AS dd FROM e),
ch AS (SELECT t.id, CAST(COALESCE(SUM(CASE WHEN f.days < 0 THEN 0 ELSE ((2 * f.n + f.dd) // (2 * f.dd)) END), 0) / 100 AS DECIMAL(38,2)) AS charged
       FROM tickets t LEFT JOIN f ON f.id = t.id WHERE t.active_tkt = 1 AND t.is_active = 1 GROUP BY t.id),
fe AS (SELECT group_id, member_id, ticket_no, tkt_suffix, SUM(COALESCE(credit, 0)) AS p
       FROM (SELECT DISTINCT * FROM ledger_entries) e
       WHERE is_active = 1 AND entry_type = 'LATE_FEE' AND transaction_date < DATE '2025-04-01' GROUP BY ALL),
co AS (SELECT t.id, CAST(COALESCE(fe.p, 0) AS DECIMAL(38,2)) AS collected FROM tickets t
       LEFT JOIN fe ON fe.group_id = t.groupid AND fe.member_id = t.memberid AND fe.ticket_no = t.tktno AND fe.tkt_suffix = t.tkt_suffix
       WHERE t.active_tkt = 1 AND t.is_active = 1)
SELECT ch.id AS holding_id, ch.charged, co.collected, CAST(ch.charged - co.collected AS DECIMAL(38,2)) AS outstanding
FROM ch JOIN co USING (id)
