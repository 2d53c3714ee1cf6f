-- Dues, account balance and prize still owed per current holding of finished groups at 2025-06-30.
WITH h AS (SELECT t.*, g.amount FROM tickets t JOIN chit_groups g ON g.id = t.groupid AND g.is_finished = 1 WHERE t.active_tkt = 1 AND t.is_active = 1),
due AS (SELECT DISTINCT groupid, Instno, auctiondate, dueamount FROM estimates WHERE auctiondate <= DATE '2025-06-30'),
u AS (
  SELECT h.id, COUNT(*) AS unpaid, SUM(COALESCE(due.dueamount, 0) * h.tkt_percentage * 0.01) AS dues
  FROM h JOIN due ON due.groupid = h.groupid
  WHERE NOT EXISTS (SELECT 1 FROM receipts r WHERE r.is_active = 1 AND r.groupid = h.groupid AND r.tktno = h.tktno AND r.tkt_suffix = h.tkt_suffix
                      AND r.date < DATE '2025-07-01' AND due.Instno BETWEEN r.installfrom AND r.installto)
  GROUP BY h.id),
a AS (
  SELECT group_id, member_id, ticket_no, tkt_suffix, SUM(COALESCE(credit, 0) - COALESCE(debit, 0)) AS balance
  FROM (SELECT DISTINCT * FROM ledger_entries) WHERE is_active = 1 AND transaction_date < DATE '2025-07-01' GROUP BY ALL),
w AS (
  SELECT b.groupid, b.tktno, b.tkt_suffix, arg_min(b.maxaucdisc, (b.installno, x.id, -b.maxaucdisc)) AS discount
  FROM bids b JOIN auctions x ON x.id = b.auctionentryid AND x.is_active = 1 AND x.auctiondate <= DATE '2025-06-30'
  WHERE b.is_prizedmember = 1 AND b.is_active = 1 GROUP BY ALL),
p AS (SELECT groupid, tktno, tkt_suffix, SUM(debit_value) AS paid FROM (SELECT DISTINCT * FROM payouts)
      WHERE is_active = 1 AND date < DATE '2025-07-01' GROUP BY ALL),
s AS (
  SELECT h.id AS holding_id, h.groupid AS group_id, h.memberid AS member_id, COALESCE(u.unpaid, 0) AS unpaid, CAST(COALESCE(u.dues, 0) AS DECIMAL(38,4)) AS dues,
         CAST(COALESCE(a.balance, 0) AS DECIMAL(38,2)) AS account,
         CAST(CASE WHEN w.discount IS NULL THEN 0 ELSE round((h.amount - w.discount) * h.tkt_percentage * 0.01, 2) - COALESCE(p.paid, 0) END AS DECIMAL(38,2)) AS prize_due
  FROM h LEFT JOIN u ON u.id = h.id
  LEFT JOIN a ON a.group_id = h.groupid AND a.member_id = h.memberid AND a.ticket_no = h.tktno AND a.tkt_suffix = h.tkt_suffix
  LEFT JOIN w ON w.groupid = h.groupid AND w.tktno = h.tktno AND w.tkt_suffix = h.tkt_suffix
  LEFT JOIN p ON p.groupid = h.groupid AND p.tktno = h.tktno AND p.tkt_suffix = h.tkt_suffix)
SELECT *, CAST(account + prize_due - dues AS DECIMAL(38,4)) AS net FROM s
