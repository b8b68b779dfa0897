SELECT * FROM rebuild_members WHERE member_id IN (SELECT id FROM pending_customers)
