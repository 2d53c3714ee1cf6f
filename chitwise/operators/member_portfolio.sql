-- One profile row per member with current holdings, at 2025-03-31.
WITH h AS (SELECT * FROM tickets WHERE active_tkt = 1 AND is_active = 1),
m AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM members) x WHERE rn = 1),
w AS (SELECT DISTINCT b.groupid, b.tktno, b.tkt_suffix FROM bids b
      JOIN auctions a ON a.id = b.auctionentryid AND a.is_active = 1 AND a.auctiondate <= DATE '2025-03-31'
      WHERE b.is_prizedmember = 1 AND b.is_active = 1),
due AS (SELECT DISTINCT groupid, Instno FROM estimates WHERE auctiondate <= DATE '2025-03-31'),
u AS (SELECT h.memberid, COUNT(*) AS n FROM h JOIN chit_groups g ON g.id = h.groupid AND g.is_finished = 0
      JOIN due d ON d.groupid = h.groupid
      WHERE NOT EXISTS (SELECT 1 FROM receipts r WHERE r.is_active = 1 AND r.groupid = h.groupid AND r.tktno = h.tktno
                          AND r.tkt_suffix = h.tkt_suffix AND r.installfrom <= d.Instno AND r.installto >= d.Instno
                          AND r.date < DATE '2025-04-01') GROUP BY h.memberid),
c AS (SELECT h.memberid, SUM(r.credit_value) AS cash FROM (SELECT DISTINCT * FROM receipts) r JOIN h ON h.id = r.group_member_id
      WHERE r.is_active = 1 AND r.date < DATE '2025-04-01' GROUP BY h.memberid),
l AS (SELECT member_id, SUM(COALESCE(credit, 0) - COALESCE(debit, 0)) AS net FROM (SELECT DISTINCT * FROM ledger_entries) e
      WHERE is_active = 1 AND transaction_date < DATE '2025-04-01' GROUP BY member_id),
b AS (SELECT h.memberid, COUNT(*) AS holdings, COUNT(DISTINCT h.groupid) AS groups,
             SUM(CASE WHEN w.groupid IS NOT NULL THEN 1 ELSE 0 END) AS prized
      FROM h LEFT JOIN w ON w.groupid = h.groupid AND w.tktno = h.tktno AND w.tkt_suffix = h.tkt_suffix GROUP BY h.memberid)
SELECT b.memberid AS member_id, m.name AS member_name, b.holdings, b.groups AS group_count, CAST(b.prized AS BIGINT) AS prized,
       CAST(COALESCE(c.cash, 0) AS DECIMAL(38,2)) AS cash_paid, CAST(COALESCE(l.net, 0) AS DECIMAL(38,2)) AS ledger_net,
       CAST(COALESCE(u.n, 0) AS BIGINT) AS unpaid
FROM b LEFT JOIN m ON m.id = b.memberid LEFT JOIN c ON c.memberid = b.memberid
LEFT JOIN l ON l.member_id = b.memberid LEFT JOIN u ON u.memberid = b.memberid
