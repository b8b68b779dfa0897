SELECT member_id, source FROM sync_members
