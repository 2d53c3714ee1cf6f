-- Printable label per current holding.
SELECT id AS holding_id,
       CAST(tktno AS VARCHAR) || ' - ' || tkt_suffix || ' / ' || CAST(CAST(tkt_percentage AS DECIMAL(5,2)) AS VARCHAR) || '%' AS label
FROM tickets WHERE active_tkt = 1 AND is_active = 1
