SELECT coalesce(COLUMNS('(.*)')::VARCHAR, '') AS "\1" FROM rebuild_members
