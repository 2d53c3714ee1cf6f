-- Per branch and month: auctions, unsettled ones, discounts kept and late fees.
WITH d AS (SELECT auctionentryid, MIN(maxaucdisc) AS lo, MAX(maxaucdisc) AS hi FROM bids WHERE is_prizedmember = 1 AND is_active = 1 GROUP BY 1),
a AS (
  SELECT g.branchid AS branch_id, CAST(date_trunc('month', a.auctiondate) AS DATE) AS month, 1 AS auctions, CASE WHEN d.lo = d.hi THEN 0 ELSE 1 END AS unsettled,
         CASE WHEN d.lo = d.hi THEN d.lo - CASE WHEN a.dividend_for > g.duration THEN 0 ELSE COALESCE(a.dividend, 0) END * g.duration ELSE 0 END AS kept, 0 AS fee
  FROM auctions a JOIN chit_groups g ON g.id = a.groupid LEFT JOIN d ON d.auctionentryid = a.id WHERE a.is_active = 1),
f AS (
  SELECT g.branchid, CAST(date_trunc('month', e.transaction_date) AS DATE), 0, 0, 0, COALESCE(e.credit, 0)
  FROM (SELECT DISTINCT * FROM ledger_entries) e JOIN chit_groups g ON g.id = e.group_id WHERE e.is_active = 1 AND e.entry_type = 'LATE_FEE')
SELECT branch_id, month, CAST(SUM(auctions) AS BIGINT) AS auctions, CAST(SUM(unsettled) AS BIGINT) AS unsettled, CAST(SUM(kept) AS DECIMAL(38,2)) AS kept,
       CAST(SUM(fee) AS DECIMAL(38,2)) AS late_fees, CAST(SUM(kept) + SUM(fee) AS DECIMAL(38,2)) AS income
FROM (SELECT * FROM a UNION ALL SELECT * FROM f) GROUP BY 1, 2
