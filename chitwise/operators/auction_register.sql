-- Auction results per group and instalment.
WITH a AS (SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY groupid, installno ORDER BY created_at DESC, id DESC) AS rn
    FROM auctions WHERE is_active = 1) x WHERE rn = 1),
b AS (SELECT DISTINCT * FROM bids WHERE is_active = 1),
wn AS (SELECT * FROM (
    SELECT auctionentryid, tktno, maxaucdisc,
           ROW_NUMBER() OVER (PARTITION BY auctionentryid ORDER BY tktno, tkt_suffix) AS rn
    FROM b WHERE is_prizedmember = 1) x WHERE rn = 1),
c AS (SELECT auctionentryid, SUM(CASE WHEN is_prizedmember = 1 THEN 1 ELSE 0 END) AS winners, COUNT(*) AS bid_count
      FROM b GROUP BY auctionentryid)
SELECT a.groupid AS group_id, a.installno AS inst_no, a.id AS auction_id, a.auctiondate AS auction_date,
       a.dividend, a.dividend_for, wn.tktno AS winner_ticket_no, wn.maxaucdisc AS winner_discount,
       CAST(COALESCE(c.winners, 0) AS BIGINT) AS winners, CAST(COALESCE(c.bid_count, 0) AS BIGINT) AS bid_count
FROM a LEFT JOIN wn ON wn.auctionentryid = a.id LEFT JOIN c ON c.auctionentryid = a.id
