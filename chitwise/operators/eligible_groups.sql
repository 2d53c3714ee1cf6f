-- Unregistered groups and registered groups with an active agreement.
SELECT id AS group_id, groupno AS group_no, branchid AS branch_id,
       group_registered_or_not = 1 AS registered
FROM chit_groups
WHERE group_registered_or_not = 0
   OR (group_registered_or_not = 1 AND agreement_id IS NOT NULL AND agreement_active = 1)
