-- Current holdings whose member and group exist (no filters on).
WITH m AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM members) x WHERE rn = 1)
SELECT t.id AS holding_id, t.groupid AS group_id, t.memberid AS member_id, m.name AS member_name, g.groupno AS group_no
FROM tickets t JOIN m ON m.id = t.memberid JOIN chit_groups g ON g.id = t.groupid
WHERE t.active_tkt = 1 AND t.is_active = 1
