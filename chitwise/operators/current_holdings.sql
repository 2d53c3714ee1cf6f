-- Current active holdings with group and latest member version.
WITH m AS (SELECT id, name, area_id FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM members) x WHERE rn = 1)
SELECT t.id AS holding_id, t.groupid AS group_id, t.tktno AS ticket_no, t.tkt_suffix AS ticket_suffix,
       t.memberid AS member_id, t.tkt_percentage AS pct, g.groupno AS group_no,
       g.emdue AS group_emdue, g.duration, g.is_active = 1 AS group_active,
       g.is_finished = 1 AS group_finished, m.name AS member_name, m.area_id
FROM tickets t JOIN chit_groups g ON g.id = t.groupid
LEFT JOIN m ON m.id = t.memberid
WHERE t.active_tkt = 1 AND t.is_active = 1
