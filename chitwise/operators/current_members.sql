-- Latest version of each member, with version count and whether its area exists.
SELECT m.id, m.name, m.area_id, m.area_name, m.fcno, m.mapped_phone, m.is_active = 1 AS is_active,
       m.joined_on, m.updated_at, v.versions, COALESCE(m.area_id IN (SELECT id FROM areas), false) AS area_known
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM members) m
JOIN (SELECT id, COUNT(DISTINCT updated_at) AS versions FROM members GROUP BY id) v ON v.id = m.id
WHERE m.rn = 1
