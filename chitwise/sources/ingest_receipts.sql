-- Distinct valid receipts, normalised.
SELECT DISTINCT id, groupid, tktno, tkt_suffix, group_member_id, installfrom, installto, credit_value, date,
       is_active = 1 AS is_active, upper(trim(pay_mode)) AS pay_mode, remarks, entered_at, CAST(date AS DATE) AS receipt_day
FROM receipts
WHERE id IS NOT NULL AND groupid IS NOT NULL AND tktno IS NOT NULL AND tkt_suffix IS NOT NULL AND installfrom IS NOT NULL
  AND installto IS NOT NULL AND credit_value IS NOT NULL AND date IS NOT NULL AND installfrom >= 1
  AND installfrom <= installto AND credit_value > 0 AND is_active IN (0, 1)
