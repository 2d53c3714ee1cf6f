-- Highest dividend_for of active auctions held by 2025-03-31, per group.
SELECT groupid AS group_id, MAX(dividend_for) AS horizon, COUNT(*) AS auctions_held
FROM auctions WHERE is_active = 1 AND auctiondate <= DATE '2025-03-31'
GROUP BY groupid
