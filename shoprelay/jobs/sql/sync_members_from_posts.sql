SELECT * FROM rebuild_members
WHERE member_id IN (SELECT customer_id FROM holders_of_changed_memberships)
