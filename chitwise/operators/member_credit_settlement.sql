-- Members' unallocated money at 2025-03-31 applied to their unpaid instalments, oldest first.
WITH due AS (SELECT DISTINCT groupid, Instno, auctiondate, dueamount FROM estimates WHERE auctiondate <= DATE '2025-03-31'),
u AS (
  SELECT t.id AS holding_id, d.Instno AS inst_no, t.memberid AS member_id, d.auctiondate AS due_date,
         CAST(d.dueamount * t.tkt_percentage * 0.01 AS DECIMAL(28,4)) AS net_share
  FROM tickets t JOIN chit_groups g ON g.id = t.groupid AND g.is_finished = 0 JOIN due d ON d.groupid = t.groupid
  WHERE t.active_tkt = 1 AND t.is_active = 1
    AND NOT EXISTS (SELECT 1 FROM receipts r WHERE r.is_active = 1 AND r.groupid = t.groupid AND r.tktno = t.tktno AND r.tkt_suffix = t.tkt_suffix
                      AND d.Instno BETWEEN r.installfrom AND r.installto AND r.date < DATE '2025-04-01')),
f AS (
  SELECT member_id, SUM(COALESCE(credit, 0) - COALESCE(debit, 0)) AS money FROM (SELECT DISTINCT * FROM ledger_entries)
  WHERE is_active = 1 AND group_id = -1 AND transaction_date < DATE '2025-04-01' GROUP BY 1 HAVING money > 0),
r AS (
  SELECT u.*, f.money, SUM(net_share) OVER (PARTITION BY member_id ORDER BY due_date, holding_id, inst_no ROWS UNBOUNDED PRECEDING) AS so_far
  FROM u JOIN f USING (member_id) WHERE net_share > 0)
SELECT holding_id, inst_no, member_id, due_date, CAST(LEAST(net_share, money - so_far + net_share) AS DECIMAL(38,4)) AS applied,
       CAST(net_share - LEAST(net_share, money - so_far + net_share) AS DECIMAL(38,4)) AS still_due,
       CAST(GREATEST(money - so_far, 0) AS DECIMAL(38,4)) AS money_left
FROM r WHERE money - so_far + net_share > 0
