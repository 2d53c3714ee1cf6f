-- Late fee per unpaid instalment at 2025-03-31, mode 'Y', rates 0.24 and 0.12; rounding
-- done on whole numbers: half up to cents, then half up to units.
WITH due AS (SELECT DISTINCT groupid, Instno, auctiondate, dueamount FROM estimates
             WHERE auctiondate <= DATE '2025-03-31'),
u AS (
  SELECT t.id AS holding_id, t.groupid, t.tktno, t.tkt_suffix, d.Instno AS inst_no,
         date_diff('day', d.auctiondate, DATE '2025-03-31') AS days,
         g.emdue * t.tkt_percentage AS share_x100
  FROM tickets t
  JOIN chit_groups g ON g.id = t.groupid AND g.is_finished = 0
  JOIN due d ON d.groupid = t.groupid
  WHERE t.active_tkt = 1 AND t.is_active = 1
    AND NOT EXISTS (SELECT 1 FROM receipts r
                    WHERE r.is_active = 1 AND r.groupid = t.groupid AND r.tktno = t.tktno
                      AND r.tkt_suffix = t.tkt_suffix AND r.installfrom <= d.Instno
                      AND r.installto >= d.Instno AND r.date < DATE '2025-04-01')),
r AS (
  SELECT u.*, CASE WHEN EXISTS (SELECT 1 FROM payouts p WHERE p.is_active = 1 AND p.groupid = u.groupid
                                  AND p.tktno = u.tktno AND p.tkt_suffix = u.tkt_suffix
                                  AND p.installment_no < u.inst_no)
                   THEN 2400 ELSE 1200 END AS rate_bp
  FROM u),
c AS (
  -- share_x100 has 4 decimals; fee cents = share_x100/100 * rate_bp/10000 * days / 365 * 100
  SELECT *, CAST(share_x100 * 10000 AS HUGEINT) * rate_bp * days AS n FROM r)
SELECT holding_id, inst_no, CAST(days AS INTEGER) AS days,
       CAST(rate_bp / 10000.0 AS DECIMAL(7,4)) AS rate,
       CAST(CASE WHEN days < 0 THEN 0
                 ELSE ((2 * n + 36500000000) // 73000000000 + 50) // 100
            END AS DECIMAL(30,2)) AS fee
FROM c
