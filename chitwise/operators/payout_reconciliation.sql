-- Prize money paid to each winning ticket against what it is owed.
WITH w AS (SELECT * FROM (
    SELECT b.groupid, b.tktno, b.tkt_suffix, b.installno AS won_inst, b.maxaucdisc AS discount,
           ROW_NUMBER() OVER (PARTITION BY b.groupid, b.tktno, b.tkt_suffix ORDER BY b.installno, a.id, b.maxaucdisc DESC) AS rn
    FROM bids b JOIN auctions a ON a.id = b.auctionentryid AND a.is_active = 1
    WHERE b.is_prizedmember = 1 AND b.is_active = 1) x WHERE rn = 1),
p AS (SELECT groupid, tktno, tkt_suffix, arg_min(tkt_percentage, id) AS pct FROM tickets WHERE active_tkt = 1 GROUP BY ALL),
pd AS (SELECT groupid, tktno, tkt_suffix, SUM(debit_value) AS paid FROM (SELECT DISTINCT * FROM payouts) q
       WHERE is_active = 1 GROUP BY ALL),
x AS (SELECT w.groupid AS group_id, w.tktno AS ticket_no, w.tkt_suffix AS ticket_suffix, w.won_inst,
             CAST(ROUND((g.amount - w.discount) * p.pct * 0.01, 2) AS DECIMAL(38,2)) AS entitled,
             CAST(COALESCE(pd.paid, 0) AS DECIMAL(38,2)) AS paid
      FROM w JOIN p USING (groupid, tktno, tkt_suffix)
      LEFT JOIN chit_groups g ON g.id = w.groupid
      LEFT JOIN pd USING (groupid, tktno, tkt_suffix))
SELECT *, CASE WHEN paid = 0 THEN 'unpaid' WHEN ABS(paid - entitled) <= 0.01 THEN 'paid'
               WHEN paid < entitled THEN 'partial' ELSE 'over' END AS status
FROM x
