-- Holding rows that held their ticket on 2025-03-31.
WITH tk AS (SELECT groupid, old_tktno, tkt_suffix, arg_min(id, id) AS t_id,
                   arg_min(newmem_joiningdate, id) AS t_date
            FROM transfers WHERE is_active = 1 GROUP BY ALL),
j AS (SELECT groupid, old_tktno, tkt_suffix, newmember_id, arg_min(newmem_joiningdate, id) AS j_date
      FROM transfers WHERE is_active = 1 GROUP BY ALL),
ex AS (SELECT DISTINCT g.groupid, g.tktno, g.tkt_suffix FROM transfers x
       JOIN tickets g ON g.id = x.group_member_id AND g.active_tkt = 0
       WHERE x.is_active = 1 AND x.newmem_joiningdate >= DATE '2025-03-31'),
c AS (
  SELECT h.*, tk.t_id, tk.t_date, j.j_date, ex.groupid IS NOT NULL AS has_exit
  FROM tickets h
  LEFT JOIN tk ON tk.groupid = h.groupid AND tk.old_tktno = h.tktno AND tk.tkt_suffix = h.tkt_suffix
  LEFT JOIN j ON j.groupid = h.groupid AND j.old_tktno = h.tktno AND j.tkt_suffix = h.tkt_suffix
             AND j.newmember_id = h.memberid
  LEFT JOIN ex ON ex.groupid = h.groupid AND ex.tktno = h.tktno AND ex.tkt_suffix = h.tkt_suffix
  WHERE h.is_active = 1)
SELECT id AS holding_id, groupid AS group_id, tktno AS ticket_no, tkt_suffix AS ticket_suffix,
       memberid AS member_id, active_tkt = 1 AS is_current
FROM c
WHERE CASE
  WHEN t_date IS NULL AND has_exit THEN active_tkt = 0
  WHEN active_tkt = 0 AND t_date IS NULL AND j_date IS NULL THEN false
  WHEN active_tkt = 0 AND t_id IS NOT NULL AND t_date <= DATE '2025-03-31' THEN false
  WHEN j_date IS NOT NULL THEN j_date <= DATE '2025-03-31'
  ELSE true END
