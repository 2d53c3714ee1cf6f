-- Instalments unpaid 90 days after falling due, by starting quarter of their group, at 2025-06-30.
WITH e AS (SELECT DISTINCT groupid, Instno, auctiondate, dueamount FROM estimates),
v AS (SELECT groupid, CAST(date_trunc('quarter', MIN(auctiondate)) AS DATE) AS vintage FROM e WHERE Instno = 1 GROUP BY 1),
p AS (
  SELECT v.vintage, e.Instno AS inst_no, COALESCE(e.dueamount, 0) * t.tkt_percentage * 0.01 AS net,
         NOT EXISTS (SELECT 1 FROM receipts r WHERE r.is_active = 1 AND r.groupid = t.groupid AND r.tktno = t.tktno AND r.tkt_suffix = t.tkt_suffix
                       AND e.Instno BETWEEN r.installfrom AND r.installto AND CAST(r.date AS DATE) <= e.auctiondate + 90) AS late
  FROM e JOIN v USING (groupid) JOIN tickets t ON t.groupid = e.groupid AND t.active_tkt = 1 AND t.is_active = 1
  WHERE e.auctiondate + 90 <= DATE '2025-06-30')
SELECT vintage, inst_no, COUNT(*) AS instalments, COUNT(*) FILTER (WHERE late) AS late, CAST(SUM(net) AS DECIMAL(38,4)) AS due,
       CAST(SUM(CASE WHEN late THEN net ELSE 0 END) AS DECIMAL(38,4)) AS late_due, COUNT(*) FILTER (WHERE late) / COUNT(*) AS late_rate
FROM p GROUP BY 1, 2
