-- Outstanding dues per active area at 2025-03-31 (mode 'Y', rates 0.24 and 0.12, all branches).
WITH m AS (SELECT * FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM members) x WHERE rn = 1),
due AS (SELECT DISTINCT groupid, Instno, auctiondate, dueamount FROM estimates
        WHERE auctiondate <= DATE '2025-03-31'),
h AS (SELECT t.*, g.emdue AS gemdue FROM tickets t JOIN chit_groups g ON g.id = t.groupid AND g.is_finished = 0
      WHERE t.active_tkt = 1 AND t.is_active = 1 AND t.groupid IN (SELECT groupid FROM due)),
u AS (
  SELECT h.id, h.groupid, h.tktno, h.tkt_suffix, d.Instno,
         h.gemdue * h.tkt_percentage * 0.01 AS gross,
         COALESCE(d.dueamount * h.tkt_percentage * 0.01, 0) AS net,
         date_diff('day', d.auctiondate, DATE '2025-03-31') AS days,
         h.gemdue * h.tkt_percentage AS share_x100
  FROM h JOIN due d ON d.groupid = h.groupid
  WHERE NOT EXISTS (SELECT 1 FROM receipts r
                    WHERE r.is_active = 1 AND r.groupid = h.groupid AND r.tktno = h.tktno
                      AND r.tkt_suffix = h.tkt_suffix AND r.installfrom <= d.Instno
                      AND r.installto >= d.Instno AND r.date < DATE '2025-04-01')),
f AS (
  SELECT u.*, CAST(share_x100 * 10000 AS HUGEINT)
              * (CASE WHEN EXISTS (SELECT 1 FROM payouts p WHERE p.is_active = 1 AND p.groupid = u.groupid
                                     AND p.tktno = u.tktno AND p.tkt_suffix = u.tkt_suffix
                                     AND p.installment_no < u.Instno) THEN 2400 ELSE 1200 END)
              * days AS n
  FROM u),
per_h AS (
  SELECT id, SUM(gross) AS amount, SUM(net) AS balance,
         SUM(CASE WHEN days < 0 THEN 0
                  ELSE ((2 * n + 36500000000) // 73000000000 + 50) // 100 END) AS fee
  FROM f GROUP BY id),
lb AS (
  SELECT group_id, member_id, ticket_no, tkt_suffix,
         SUM(COALESCE(credit, 0)) - SUM(COALESCE(debit, 0)) AS bal
  FROM (SELECT DISTINCT * FROM ledger_entries) e
  WHERE is_active = 1 AND group_id <> -1 AND transaction_date < DATE '2025-04-01'
  GROUP BY ALL),
hx AS (
  SELECT h.id, m.area_id, COALESCE(lb.bal, 0) AS running_bal, COALESCE(per_h.amount, 0) AS amount,
         COALESCE(per_h.balance, 0) AS balance, COALESCE(per_h.fee, 0) AS fee,
         GREATEST(COALESCE(per_h.balance, 0) - COALESCE(lb.bal, 0), 0) AS arrear
  FROM h JOIN m ON m.id = h.memberid
  LEFT JOIN per_h ON per_h.id = h.id
  LEFT JOIN lb ON lb.group_id = h.groupid AND lb.member_id = h.memberid
              AND lb.ticket_no = h.tktno AND lb.tkt_suffix = h.tkt_suffix),
pa AS (SELECT area_id, SUM(running_bal) AS running_bal, SUM(amount) AS amount, SUM(balance) AS balance,
              SUM(fee) AS fee, SUM(arrear) AS arrear FROM hx GROUP BY area_id),
q AS (SELECT m.id, m.area_id FROM m WHERE m.is_active = 1 AND m.id IN (
        SELECT t.memberid FROM tickets t WHERE t.active_tkt = 1 AND t.is_active = 1
          AND t.groupid IN (SELECT groupid FROM estimates WHERE auctiondate <= DATE '2025-03-31'))),
mb AS (SELECT member_id, SUM(COALESCE(credit, 0)) - SUM(COALESCE(debit, 0)) AS bal
       FROM (SELECT DISTINCT * FROM ledger_entries) e
       WHERE is_active = 1 AND group_id = -1 AND transaction_date < DATE '2025-04-01'
       GROUP BY member_id),
ua AS (SELECT q.area_id, SUM(COALESCE(mb.bal, 0)) AS others,
              SUM(CASE WHEN mb.bal < 0 THEN -mb.bal ELSE 0 END) AS debit_others
       FROM q LEFT JOIN mb ON mb.member_id = q.id GROUP BY q.area_id)
SELECT a.id AS area_id, a.areaname AS area_name,
       CAST(COALESCE(pa.running_bal, 0) AS DECIMAL(38,2)) AS running_bal,
       CAST(COALESCE(ua.others, 0) AS DECIMAL(38,2)) AS others,
       CAST(COALESCE(ua.debit_others, 0) AS DECIMAL(38,2)) AS debit_others,
       CAST(COALESCE(pa.amount - pa.balance, 0) AS DECIMAL(38,4)) AS dividend,
       CAST(COALESCE(pa.amount, 0) AS DECIMAL(38,4)) AS amount,
       CAST(COALESCE(pa.fee, 0) AS DECIMAL(38,2)) AS late_fee_amt,
       CAST(COALESCE(pa.balance, 0) AS DECIMAL(38,4)) AS balance,
       CAST(COALESCE(pa.arrear, 0) AS DECIMAL(38,4)) AS arrear,
       b.name AS branch_name
FROM areas a LEFT JOIN branches b ON b.id = a.branch_id
LEFT JOIN pa ON pa.area_id = a.id
LEFT JOIN ua ON ua.area_id = a.id
WHERE a.is_active = 1
