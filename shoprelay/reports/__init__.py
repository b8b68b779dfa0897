"""Read-only reports on the shop, its change log and their consistency with the CRM."""
