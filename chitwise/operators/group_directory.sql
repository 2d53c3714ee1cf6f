-- All groups in natural group-number order.
SELECT ROW_NUMBER() OVER (ORDER BY ln, g.groupno, g.id) AS rank, g.id AS group_id, g.groupno AS group_no,
       ln AS leading_number, b.name AS branch_name
FROM (SELECT *, COALESCE(TRY_CAST(NULLIF(regexp_extract(groupno, '^\s*([0-9]+)', 1), '') AS BIGINT), 0) AS ln
      FROM chit_groups) g
LEFT JOIN branches b ON b.id = g.branchid
