-- Holdings that won by 2025-03-31 and left later instalments unpaid.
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
m AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM members) x WHERE rn = 1),
w AS (SELECT group_id, ticket_no, ticket_suffix, won_inst FROM (
        SELECT b.groupid AS group_id, b.tktno AS ticket_no, b.tkt_suffix AS ticket_suffix, b.installno AS won_inst,
               ROW_NUMBER() OVER (PARTITION BY b.groupid, b.tktno, b.tkt_suffix ORDER BY b.installno, a.id, b.maxaucdisc DESC) AS rn
        FROM bids b JOIN auctions a ON a.id = b.auctionentryid AND a.is_active = 1 AND a.auctiondate <= DATE '2025-03-31'
        WHERE b.is_prizedmember = 1 AND b.is_active = 1) x WHERE rn = 1),
po AS (SELECT groupid, tktno, tkt_suffix, SUM(debit_value) AS paid FROM (SELECT DISTINCT * FROM payouts) p
       WHERE is_active = 1 AND date < DATE '2025-04-01' GROUP BY ALL)
SELECT u.holding_id, w.won_inst, COUNT(*) AS unpaid_after_win,
       CAST(SUM(COALESCE(u.net_share, 0)) AS DECIMAL(38,4)) AS net_due_after_win,
       CAST(COALESCE(MAX(po.paid), 0) AS DECIMAL(38,2)) AS paid_out
FROM u JOIN w USING (group_id, ticket_no, ticket_suffix)
LEFT JOIN po ON po.groupid = u.group_id AND po.tktno = u.ticket_no AND po.tkt_suffix = u.ticket_suffix
WHERE u.inst_no > w.won_inst GROUP BY u.holding_id, w.won_inst
