-- Dividends applied to instalments auctioned by 2025-03-31, per group.
SELECT s.groupid AS group_id, CAST(x.applied AS DECIMAL(38,2)) AS applied
FROM (SELECT DISTINCT groupid FROM auctions WHERE auctiondate <= DATE '2025-03-31') s
LEFT JOIN (
  SELECT a.groupid, SUM(b.dividend) AS applied
  FROM auctions a JOIN auctions b
    ON b.groupid = a.groupid AND b.dividend_for = a.installno AND b.is_active = 1
  WHERE a.is_active = 1 AND a.auctiondate <= DATE '2025-03-31'
  GROUP BY a.groupid) x ON x.groupid = s.groupid
