-- Per group: auctions held, progress, discounts, dividends, prizes paid and cash collected.
WITH reg AS (SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY groupid, installno ORDER BY created_at DESC, id DESC) AS rn
    FROM auctions WHERE is_active = 1) x WHERE rn = 1),
b AS (SELECT DISTINCT * FROM bids WHERE is_active = 1 AND is_prizedmember = 1),
wn AS (SELECT * FROM (SELECT auctionentryid, maxaucdisc,
         ROW_NUMBER() OVER (PARTITION BY auctionentryid ORDER BY tktno, tkt_suffix) AS rn FROM b) x WHERE rn = 1),
r AS (SELECT reg.groupid, SUM(COALESCE(wn.maxaucdisc, 0)) AS disc, SUM(COALESCE(reg.dividend, 0)) AS divi
      FROM reg LEFT JOIN wn ON wn.auctionentryid = reg.id GROUP BY reg.groupid),
h AS (SELECT groupid, COUNT(DISTINCT installno) AS n, MAX(installno) AS last_inst FROM auctions WHERE is_active = 1 GROUP BY groupid),
p AS (SELECT groupid, SUM(debit_value) AS s FROM (SELECT DISTINCT * FROM payouts) q WHERE is_active = 1 GROUP BY groupid),
c AS (SELECT groupid, SUM(credit_value) AS s FROM (SELECT DISTINCT * FROM receipts) q WHERE is_active = 1 GROUP BY groupid)
SELECT g.id AS group_id, CAST(COALESCE(h.n, 0) AS BIGINT) AS auctions_held, h.last_inst,
       CASE WHEN g.duration > 0 THEN COALESCE(h.n, 0) / g.duration END AS progress,
       CAST(COALESCE(r.disc, 0) AS DECIMAL(38,2)) AS total_discount, CAST(COALESCE(r.divi, 0) AS DECIMAL(38,2)) AS total_dividend,
       CAST(COALESCE(p.s, 0) AS DECIMAL(38,2)) AS payouts_total, CAST(COALESCE(c.s, 0) AS DECIMAL(38,2)) AS collected
FROM chit_groups g LEFT JOIN h ON h.groupid = g.id LEFT JOIN r ON r.groupid = g.id
LEFT JOIN p ON p.groupid = g.id LEFT JOIN c ON c.groupid = g.id
