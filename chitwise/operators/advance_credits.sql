-- Instalment up to which each current holding has an advance credited.
WITH a AS (SELECT group_id, member_id, ticket_no, tkt_suffix, MAX(inst_no) AS ai, COUNT(*) AS n
           FROM (SELECT DISTINCT * FROM ledger_entries) e
           WHERE is_active = 1 AND entry_type = 'ADVANCE' AND credit > 0 AND inst_no IS NOT NULL GROUP BY ALL)
SELECT t.id AS holding_id, CAST(COALESCE(a.ai, 0) AS INTEGER) AS advance_inst, CAST(COALESCE(a.n, 0) AS BIGINT) AS advance_count
FROM tickets t LEFT JOIN a ON a.group_id = t.groupid AND a.member_id = t.memberid AND a.ticket_no = t.tktno
                          AND a.tkt_suffix = t.tkt_suffix
WHERE t.active_tkt = 1 AND t.is_active = 1
