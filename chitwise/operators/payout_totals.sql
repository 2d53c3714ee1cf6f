-- Prize money per ticket key, distinct active payouts dated by 2025-03-31.
SELECT groupid AS group_id, tktno AS ticket_no, tkt_suffix AS ticket_suffix,
       CAST(SUM(debit_value) AS DECIMAL(38,2)) AS paid, COUNT(*) AS payout_rows,
       MIN(date) AS first_paid_on, MIN(installment_no) AS won_inst
FROM (SELECT DISTINCT * FROM payouts) p
WHERE is_active = 1 AND date < DATE '2025-04-01'
GROUP BY groupid, tktno, tkt_suffix
