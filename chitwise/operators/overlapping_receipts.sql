-- Pairs of distinct active receipts of one ticket that share an instalment.
WITH r AS (SELECT DISTINCT * FROM receipts WHERE is_active = 1)
SELECT a.groupid AS group_id, a.tktno AS ticket_no, a.tkt_suffix AS ticket_suffix, a.id AS id_a, b.id AS id_b,
       GREATEST(a.installfrom, b.installfrom) AS overlap_from, LEAST(a.installto, b.installto) AS overlap_to
FROM r a JOIN r b ON a.groupid = b.groupid AND a.tktno = b.tktno AND a.tkt_suffix = b.tkt_suffix
 AND a.id < b.id AND a.installfrom <= b.installto AND b.installfrom <= a.installto
