-- Statement position per current holding at 2025-03-31.
WITH rt AS (SELECT groupid, tktno, tkt_suffix, SUM(credit_value) AS cash, MAX(installto) AS pt
            FROM (SELECT DISTINCT * FROM receipts) r
            WHERE is_active = 1 AND date < DATE '2025-04-01' GROUP BY ALL),
po AS (SELECT groupid, tktno, tkt_suffix, SUM(debit_value) AS paid
       FROM (SELECT DISTINCT * FROM payouts) p
       WHERE is_active = 1 AND date < DATE '2025-04-01' GROUP BY ALL),
wb AS (SELECT groupid, tktno, tkt_suffix, disc FROM (
         SELECT b.groupid, b.tktno, b.tkt_suffix, b.maxaucdisc AS disc,
                ROW_NUMBER() OVER (PARTITION BY b.groupid, b.tktno, b.tkt_suffix
                                   ORDER BY b.installno, a.id, b.maxaucdisc DESC) AS rn
         FROM bids b JOIN auctions a ON a.id = b.auctionentryid AND a.is_active = 1
         WHERE b.is_prizedmember = 1 AND b.is_active = 1) x WHERE rn = 1),
ad AS (SELECT a.groupid, SUM(b.dividend) AS applied
       FROM auctions a JOIN auctions b ON b.groupid = a.groupid AND b.dividend_for = a.installno AND b.is_active = 1
       WHERE a.is_active = 1 AND a.auctiondate <= DATE '2025-03-31' GROUP BY a.groupid)
SELECT h.id AS holding_id, rt.pt AS paid_through, CAST(rt.cash AS DECIMAL(38,2)) AS cash,
       CAST(po.paid AS DECIMAL(38,2)) AS paid,
       CAST(CASE WHEN po.paid IS NULL THEN COALESCE(wb.disc, 0)
                 ELSE (g.duration - rt.pt) * g.emdue * h.tkt_percentage * 0.01 END AS DECIMAL(38,4)) AS debit,
       CAST(CASE WHEN po.paid IS NULL THEN rt.pt * g.emdue * h.tkt_percentage * 0.01 ELSE 0 END AS DECIMAL(38,4)) AS credit,
       CAST(COALESCE(rt.cash, 0) + ad.applied * h.tkt_percentage * 0.01
            - COALESCE(rt.pt, 0) * g.emdue * h.tkt_percentage * 0.01 AS DECIMAL(38,4)) AS dividend
FROM tickets h JOIN chit_groups g ON g.id = h.groupid
LEFT JOIN rt ON rt.groupid = h.groupid AND rt.tktno = h.tktno AND rt.tkt_suffix = h.tkt_suffix
LEFT JOIN po ON po.groupid = h.groupid AND po.tktno = h.tktno AND po.tkt_suffix = h.tkt_suffix
LEFT JOIN wb ON wb.groupid = h.groupid AND wb.tktno = h.tktno AND wb.tkt_suffix = h.tkt_suffix
LEFT JOIN ad ON ad.groupid = h.groupid
WHERE h.active_tkt = 1 AND h.is_active = 1
