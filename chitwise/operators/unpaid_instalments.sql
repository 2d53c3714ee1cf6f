-- Due schedule rows by 2025-03-31 of current holdings in unfinished groups, not covered
-- by an active receipt dated by then.
WITH due AS (SELECT DISTINCT groupid, Instno, auctiondate, dueamount FROM estimates
             WHERE auctiondate <= DATE '2025-03-31')
SELECT t.id AS holding_id, t.groupid AS group_id, t.tktno AS ticket_no, t.tkt_suffix AS ticket_suffix,
       t.memberid AS member_id, d.Instno AS inst_no, d.auctiondate AS due_date,
       CAST(g.emdue * t.tkt_percentage * 0.01 AS DECIMAL(38,4)) AS gross_share,
       CAST(d.dueamount * t.tkt_percentage * 0.01 AS DECIMAL(38,4)) AS net_share
FROM tickets t
JOIN chit_groups g ON g.id = t.groupid AND g.is_finished = 0
JOIN due d ON d.groupid = t.groupid
WHERE t.active_tkt = 1 AND t.is_active = 1
  AND NOT EXISTS (SELECT 1 FROM receipts r
                  WHERE r.is_active = 1 AND r.groupid = t.groupid AND r.tktno = t.tktno
                    AND r.tkt_suffix = t.tkt_suffix AND r.installfrom <= d.Instno
                    AND r.installto >= d.Instno AND r.date < DATE '2025-04-01')
