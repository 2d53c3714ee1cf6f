-- Dividend share on instalments paid beyond the dividend horizon at 2025-03-31.
WITH pt AS (SELECT groupid, tktno, tkt_suffix, MAX(installto) AS pt FROM receipts
            WHERE is_active = 1 AND date < DATE '2025-04-01' GROUP BY ALL),
hz AS (SELECT groupid, MAX(dividend_for) AS hz FROM auctions
       WHERE is_active = 1 AND auctiondate <= DATE '2025-03-31' GROUP BY ALL),
kr AS (SELECT groupid, tktno, tkt_suffix, COUNT(*) AS n, arg_min(tkt_percentage, id) AS pct
       FROM tickets WHERE is_active = 1 AND groupid IN (SELECT id FROM chit_groups) GROUP BY ALL),
q AS (SELECT pt.groupid, pt.tktno, pt.tkt_suffix, SUM(a.dividend) AS d
      FROM pt JOIN hz USING (groupid)
      JOIN auctions a ON a.groupid = pt.groupid AND a.is_active = 1
                     AND a.dividend_for > hz.hz AND a.dividend_for <= pt.pt
      GROUP BY ALL)
SELECT q.groupid AS group_id, q.tktno AS ticket_no, q.tkt_suffix AS ticket_suffix,
       CAST(q.d * kr.n * kr.pct * 0.01 AS DECIMAL(38,4)) AS prepaid
FROM q JOIN kr USING (groupid, tktno, tkt_suffix)
