-- Net dues scheduled and cash collected per area and month of 2024.
WITH m AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM members) x WHERE rn = 1),
e AS (SELECT DISTINCT groupid, Instno, auctiondate, dueamount FROM estimates
      WHERE auctiondate >= DATE '2024-01-01' AND auctiondate < DATE '2025-01-01'),
bl AS (SELECT m.area_id, CAST(date_trunc('month', e.auctiondate) AS DATE) AS month,
              SUM(COALESCE(e.dueamount, 0) * t.tkt_percentage * 0.01) AS billed
       FROM e JOIN tickets t ON t.groupid = e.groupid AND t.active_tkt = 1 AND t.is_active = 1
       LEFT JOIN m ON m.id = t.memberid GROUP BY 1, 2),
ka AS (SELECT t.groupid, t.tktno, t.tkt_suffix, m.area_id FROM (
         SELECT groupid, tktno, tkt_suffix, arg_min(memberid, id) AS memberid FROM tickets WHERE active_tkt = 1 GROUP BY ALL) t
       LEFT JOIN m ON m.id = t.memberid),
co AS (SELECT ka.area_id, CAST(date_trunc('month', r.date) AS DATE) AS month, SUM(r.credit_value) AS collected
       FROM (SELECT DISTINCT * FROM receipts) r
       LEFT JOIN ka ON ka.groupid = r.groupid AND ka.tktno = r.tktno AND ka.tkt_suffix = r.tkt_suffix
       WHERE r.is_active = 1 AND r.date >= DATE '2024-01-01' AND r.date < DATE '2025-01-01' GROUP BY 1, 2),
j AS (SELECT COALESCE(bl.area_id, co.area_id) AS area_id, COALESCE(bl.month, co.month) AS month,
             CAST(COALESCE(bl.billed, 0) AS DECIMAL(38,4)) AS billed, CAST(COALESCE(co.collected, 0) AS DECIMAL(38,2)) AS collected
      FROM bl FULL JOIN co ON bl.area_id IS NOT DISTINCT FROM co.area_id AND bl.month = co.month)
SELECT area_id, month, billed, collected,
       CASE WHEN billed <> 0 THEN CAST(collected AS DOUBLE) / CAST(billed AS DOUBLE) END AS ratio
FROM j WHERE billed <> 0 OR collected <> 0
