-- Holdings in arrears at 2025-03-31 ranked per collector by amount owed.
WITH due AS (SELECT DISTINCT groupid, Instno, auctiondate, dueamount FROM estimates WHERE auctiondate <= DATE '2025-03-31'),
h AS (SELECT t.* FROM tickets t JOIN chit_groups g ON g.id = t.groupid AND g.is_finished = 0
      WHERE t.active_tkt = 1 AND t.is_active = 1 AND t.groupid IN (SELECT groupid FROM due)),
un AS (SELECT h.id, SUM(COALESCE(d.dueamount * h.tkt_percentage * 0.01, 0)) AS net FROM h JOIN due d ON d.groupid = h.groupid
       WHERE NOT EXISTS (SELECT 1 FROM receipts r WHERE r.is_active = 1 AND r.groupid = h.groupid AND r.tktno = h.tktno
                           AND r.tkt_suffix = h.tkt_suffix AND r.installfrom <= d.Instno AND r.installto >= d.Instno
                           AND r.date < DATE '2025-04-01') GROUP BY h.id),
lb AS (SELECT group_id, member_id, ticket_no, tkt_suffix, SUM(COALESCE(credit, 0)) - SUM(COALESCE(debit, 0)) AS bal
       FROM (SELECT DISTINCT * FROM ledger_entries) e
       WHERE is_active = 1 AND group_id <> -1 AND transaction_date < DATE '2025-04-01' GROUP BY ALL),
a AS (SELECT h.*, CAST(GREATEST(COALESCE(un.net, 0) - COALESCE(lb.bal, 0), 0) AS DECIMAL(38,4)) AS arrear
      FROM h LEFT JOIN un ON un.id = h.id
      LEFT JOIN lb ON lb.group_id = h.groupid AND lb.member_id = h.memberid AND lb.ticket_no = h.tktno AND lb.tkt_suffix = h.tkt_suffix),
m AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM members) x WHERE rn = 1)
SELECT m.fcno AS fc_no, ROW_NUMBER() OVER (PARTITION BY m.fcno ORDER BY a.arrear DESC, a.id) AS visit_rank,
       a.id AS holding_id, a.groupid AS group_id, g.groupno AS group_no, a.tktno AS ticket_no, a.tkt_suffix AS ticket_suffix,
       a.memberid AS member_id, m.name AS member_name, m.mapped_phone AS phone, m.area_id, a.arrear
FROM a LEFT JOIN m ON m.id = a.memberid LEFT JOIN chit_groups g ON g.id = a.groupid
WHERE a.arrear > 0
