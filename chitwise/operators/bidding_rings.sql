-- Pairs of members who took part in at least three auctions together.
WITH i AS (SELECT groupid, old_tktno, tkt_suffix, newmember_id, arg_min(struct_pack(d := newmem_joiningdate), id).d AS d FROM transfers WHERE is_active = 1 GROUP BY ALL),
o AS (SELECT group_member_id, arg_min(struct_pack(d := newmem_joiningdate), id).d AS d FROM transfers WHERE is_active = 1 GROUP BY ALL),
own AS (
  SELECT t.groupid, t.tktno, t.tkt_suffix, t.memberid, COALESCE(i.d, CAST(t.joined_at AS DATE)) AS since, o.d AS until
  FROM tickets t LEFT JOIN i ON i.groupid = t.groupid AND i.old_tktno = t.tktno AND i.tkt_suffix = t.tkt_suffix AND i.newmember_id = t.memberid
  LEFT JOIN o ON o.group_member_id = t.id WHERE t.is_active = 1),
p AS (
  SELECT a.id AS auction, a.groupid, w.memberid AS member, MAX(CASE WHEN b.is_prizedmember = 1 THEN 1 ELSE 0 END) AS won
  FROM bids b JOIN auctions a ON a.id = b.auctionentryid AND a.is_active = 1
  JOIN own w ON w.groupid = b.groupid AND w.tktno = b.tktno AND w.tkt_suffix = b.tkt_suffix
    AND w.since <= CAST(b.bid_at AS DATE) AND (w.until IS NULL OR w.until > CAST(b.bid_at AS DATE))
  WHERE b.is_active = 1 AND w.memberid IS NOT NULL GROUP BY 1, 2, 3),
n AS (SELECT member, COUNT(*) AS n FROM p GROUP BY 1),
s AS (
  SELECT x.member AS member_a, y.member AS member_b, COUNT(*) AS shared, COUNT(DISTINCT x.groupid) AS groups, CAST(SUM(x.won) AS BIGINT) AS a_wins, CAST(SUM(y.won) AS BIGINT) AS b_wins
  FROM p x JOIN p y ON y.auction = x.auction AND x.member < y.member GROUP BY 1, 2 HAVING COUNT(*) >= 3)
SELECT s.*, s.shared / LEAST(a.n, b.n) AS overlap FROM s JOIN n a ON a.member = s.member_a JOIN n b ON b.member = s.member_b
