-- Unpaid instalments at 2025-03-31 by age bucket and member area.
WITH due AS (SELECT DISTINCT groupid, Instno, auctiondate, dueamount FROM estimates WHERE auctiondate <= DATE '2025-03-31'),
u AS (
  SELECT t.id AS holding_id, t.groupid AS group_id, t.tktno AS ticket_no, t.tkt_suffix AS ticket_suffix,
         t.memberid AS member_id, d.Instno AS inst_no, d.auctiondate AS due_date,
         g.emdue * t.tkt_percentage * 0.01 AS gross_share, d.dueamount * t.tkt_percentage * 0.01 AS net_share
  FROM tickets t JOIN chit_groups g ON g.id = t.groupid AND g.is_finished = 0 JOIN due d ON d.groupid = t.groupid
  WHERE t.active_tkt = 1 AND t.is_active = 1
    AND NOT EXISTS (SELECT 1 FROM receipts r WHERE r.is_active = 1 AND r.groupid = t.groupid AND r.tktno = t.tktno
                      AND r.tkt_suffix = t.tkt_suffix AND r.installfrom <= d.Instno AND r.installto >= d.Instno
                      AND r.date < DATE '2025-04-01')),
m AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM members) x WHERE rn = 1)
SELECT m.area_id,
       CASE WHEN date_diff('day', due_date, DATE '2025-03-31') <= 30 THEN '0-30'
            WHEN date_diff('day', due_date, DATE '2025-03-31') <= 60 THEN '31-60'
            WHEN date_diff('day', due_date, DATE '2025-03-31') <= 90 THEN '61-90'
            WHEN date_diff('day', due_date, DATE '2025-03-31') <= 180 THEN '91-180' ELSE '181+' END AS bucket,
       COUNT(*) AS instalments, COUNT(DISTINCT holding_id) AS holdings,
       CAST(SUM(COALESCE(net_share, 0)) AS DECIMAL(38,4)) AS net_due, CAST(SUM(gross_share) AS DECIMAL(38,4)) AS gross_due
FROM u LEFT JOIN m ON m.id = u.member_id GROUP BY 1, 2
