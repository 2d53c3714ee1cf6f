-- Expected net instalment inflow per future month after 2025-03-31.
SELECT CAST(date_trunc('month', e.auctiondate) AS DATE) AS month, COUNT(*) AS instalments,
       CAST(SUM(COALESCE(e.dueamount * t.tkt_percentage * 0.01, 0)) AS DECIMAL(38,4)) AS expected,
       CAST(SUM(g.emdue * t.tkt_percentage * 0.01) AS DECIMAL(38,4)) AS gross
FROM (SELECT DISTINCT groupid, Instno, auctiondate, dueamount FROM estimates WHERE auctiondate > DATE '2025-03-31') e
JOIN chit_groups g ON g.id = e.groupid AND g.is_active = 1 AND g.is_finished = 0
JOIN tickets t ON t.groupid = e.groupid AND t.active_tkt = 1 AND t.is_active = 1
GROUP BY 1
