-- First and last auction of each group by auction id, and the dates a statement shows.
WITH f AS (SELECT groupid, arg_min(installno, id) AS fi, arg_min(auctiondate, id) AS fd,
                  arg_max(installno, id) AS li, arg_max(auctiondate, id) AS ld FROM auctions GROUP BY groupid)
SELECT g.id AS group_id, fi AS first_inst, fd AS first_date, li AS last_inst, ld AS last_date,
       COALESCE(li = g.duration, false) AS complete,
       CASE WHEN COALESCE(li = g.duration, false) THEN NULL ELSE fd END AS shown_first_date,
       CASE WHEN COALESCE(li = g.duration, false) THEN ld END AS shown_last_date,
       CASE WHEN g.last_auction_date IS NOT NULL THEN g.first_auction_date END AS plan_date
FROM f JOIN chit_groups g ON g.id = f.groupid
