-- Prized bid per ticket key on active auctions, lowest instalment first.
SELECT group_id, ticket_no, ticket_suffix, won_inst, discount, auction_id, auction_date FROM (
  SELECT b.groupid AS group_id, b.tktno AS ticket_no, b.tkt_suffix AS ticket_suffix,
         b.installno AS won_inst, b.maxaucdisc AS discount, a.id AS auction_id,
         a.auctiondate AS auction_date,
         ROW_NUMBER() OVER (PARTITION BY b.groupid, b.tktno, b.tkt_suffix
                            ORDER BY b.installno, a.id, b.maxaucdisc DESC) AS rn
  FROM bids b JOIN auctions a ON a.id = b.auctionentryid AND a.is_active = 1
  WHERE b.is_prizedmember = 1 AND b.is_active = 1) w
WHERE rn = 1
