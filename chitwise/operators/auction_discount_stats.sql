-- Winning discount as a share of chit value by duration, value and stage.
WITH reg AS (SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY groupid, installno ORDER BY created_at DESC, id DESC) AS rn
    FROM auctions WHERE is_active = 1) x WHERE rn = 1),
b AS (SELECT DISTINCT * FROM bids WHERE is_active = 1 AND is_prizedmember = 1),
wn AS (SELECT * FROM (SELECT auctionentryid, maxaucdisc,
         ROW_NUMBER() OVER (PARTITION BY auctionentryid ORDER BY tktno, tkt_suffix) AS rn FROM b) x WHERE rn = 1),
x AS (SELECT g.duration, g.amount, CAST(ceil(4.0 * reg.installno / g.duration) AS INTEGER) AS stage,
             CAST(wn.maxaucdisc AS DOUBLE) / CAST(g.amount AS DOUBLE) AS ratio
      FROM reg JOIN wn ON wn.auctionentryid = reg.id JOIN chit_groups g ON g.id = reg.groupid
      WHERE wn.maxaucdisc IS NOT NULL)
SELECT duration, amount, stage, COUNT(*) AS auctions, AVG(ratio) AS mean_ratio, MIN(ratio) AS min_ratio, MAX(ratio) AS max_ratio
FROM x GROUP BY ALL
