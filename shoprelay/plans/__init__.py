"""Plans that transform shop tables into CRM records, for full or incremental loads."""
