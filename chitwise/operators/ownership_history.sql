-- Validity period of every active holding row.
WITH i AS (SELECT groupid, old_tktno, tkt_suffix, newmember_id, arg_min(newmem_joiningdate, id) AS d
           FROM transfers WHERE is_active = 1 GROUP BY ALL),
o AS (SELECT group_member_id, arg_min(newmem_joiningdate, id) AS d FROM transfers WHERE is_active = 1 GROUP BY ALL)
SELECT t.id AS holding_id, t.groupid AS group_id, t.tktno AS ticket_no, t.tkt_suffix AS ticket_suffix,
       t.memberid AS member_id, COALESCE(i.d, CAST(t.joined_at AS DATE)) AS valid_from, o.d AS valid_to,
       t.active_tkt = 1 AS is_current
FROM tickets t
LEFT JOIN i ON i.groupid = t.groupid AND i.old_tktno = t.tktno AND i.tkt_suffix = t.tkt_suffix AND i.newmember_id = t.memberid
LEFT JOIN o ON o.group_member_id = t.id
WHERE t.is_active = 1
