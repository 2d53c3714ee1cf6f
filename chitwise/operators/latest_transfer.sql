-- Flag the current holding matched by the newest transfer of the whole table.
WITH l AS (SELECT * FROM transfers ORDER BY newmem_joiningdate DESC NULLS LAST, id LIMIT 1)
SELECT t.id AS holding_id, COALESCE(l.id IS NOT NULL, false) AS is_member_transfer, l.newmem_joiningdate AS transfer_date
FROM tickets t LEFT JOIN l ON l.groupid = t.groupid AND l.old_tktno = t.tktno AND l.tkt_suffix = t.tkt_suffix
                        AND l.newmember_id = t.memberid
WHERE t.active_tkt = 1 AND t.is_active = 1
