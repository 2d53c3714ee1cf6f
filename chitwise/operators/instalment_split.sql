-- Unpaid gross and net dues per holding at 2025-03-31.
WITH due AS (SELECT DISTINCT groupid, Instno, auctiondate, dueamount FROM estimates
             WHERE auctiondate <= DATE '2025-03-31'),
u AS (
  SELECT t.id AS holding_id, g.emdue * t.tkt_percentage * 0.01 AS gross,
         COALESCE(d.dueamount * t.tkt_percentage * 0.01, 0) AS net
  FROM tickets t
  JOIN chit_groups g ON g.id = t.groupid AND g.is_finished = 0
  JOIN due d ON d.groupid = t.groupid
  WHERE t.active_tkt = 1 AND t.is_active = 1
    AND NOT EXISTS (SELECT 1 FROM receipts r
                    WHERE r.is_active = 1 AND r.groupid = t.groupid AND r.tktno = t.tktno
                      AND r.tkt_suffix = t.tkt_suffix AND r.installfrom <= d.Instno
                      AND r.installto >= d.Instno AND r.date < DATE '2025-04-01'))
SELECT holding_id, COUNT(*) AS unpaid_count,
       CAST(SUM(gross) AS DECIMAL(38,4)) AS amount,
       CAST(SUM(net) AS DECIMAL(38,4)) AS balance,
       CAST(SUM(gross) - SUM(net) AS DECIMAL(38,4)) AS dividend
FROM u GROUP BY holding_id
