-- Per branch: running groups, current holdings, members, cash 2025-01-01..2025-03-31, arrears at 2025-03-31.
WITH due AS (SELECT DISTINCT groupid, Instno, auctiondate, dueamount FROM estimates WHERE auctiondate <= DATE '2025-03-31'),
h AS (SELECT t.* FROM tickets t JOIN chit_groups g ON g.id = t.groupid AND g.is_finished = 0
      WHERE t.active_tkt = 1 AND t.is_active = 1 AND t.groupid IN (SELECT groupid FROM due)),
un AS (SELECT h.id, SUM(COALESCE(d.dueamount * h.tkt_percentage * 0.01, 0)) AS net
       FROM h JOIN due d ON d.groupid = h.groupid
       WHERE NOT EXISTS (SELECT 1 FROM receipts r WHERE r.is_active = 1 AND r.groupid = h.groupid AND r.tktno = h.tktno
                           AND r.tkt_suffix = h.tkt_suffix AND r.installfrom <= d.Instno AND r.installto >= d.Instno
                           AND r.date < DATE '2025-04-01') GROUP BY h.id),
lb AS (SELECT group_id, member_id, ticket_no, tkt_suffix, SUM(COALESCE(credit, 0)) - SUM(COALESCE(debit, 0)) AS bal
       FROM (SELECT DISTINCT * FROM ledger_entries) e
       WHERE is_active = 1 AND group_id <> -1 AND transaction_date < DATE '2025-04-01' GROUP BY ALL),
arr AS (SELECT g.branchid, SUM(GREATEST(COALESCE(un.net, 0) - COALESCE(lb.bal, 0), 0)) AS arrear
        FROM h JOIN chit_groups g ON g.id = h.groupid LEFT JOIN un ON un.id = h.id
        LEFT JOIN lb ON lb.group_id = h.groupid AND lb.member_id = h.memberid AND lb.ticket_no = h.tktno AND lb.tkt_suffix = h.tkt_suffix
        GROUP BY g.branchid),
ag AS (SELECT branchid, COUNT(*) AS n FROM chit_groups WHERE is_active = 1 AND is_finished = 0 GROUP BY branchid),
ho AS (SELECT g.branchid, COUNT(*) AS n, COUNT(DISTINCT t.memberid) AS m FROM tickets t JOIN chit_groups g ON g.id = t.groupid
       WHERE t.active_tkt = 1 AND t.is_active = 1 GROUP BY g.branchid),
co AS (SELECT g.branchid, SUM(r.credit_value) AS c FROM (SELECT DISTINCT * FROM receipts) r JOIN chit_groups g ON g.id = r.groupid
       WHERE r.is_active = 1 AND r.date >= DATE '2025-01-01' AND r.date < DATE '2025-04-01' GROUP BY g.branchid)
SELECT b.id AS branch_id, b.name AS branch_name, CAST(COALESCE(ag.n, 0) AS BIGINT) AS active_groups,
       CAST(COALESCE(ho.n, 0) AS BIGINT) AS holdings, CAST(COALESCE(ho.m, 0) AS BIGINT) AS members,
       CAST(COALESCE(co.c, 0) AS DECIMAL(38,2)) AS collected, CAST(COALESCE(arr.arrear, 0) AS DECIMAL(38,4)) AS arrear
FROM branches b LEFT JOIN ag ON ag.branchid = b.id LEFT JOIN ho ON ho.branchid = b.id
LEFT JOIN co ON co.branchid = b.id LEFT JOIN arr ON arr.branchid = b.id
