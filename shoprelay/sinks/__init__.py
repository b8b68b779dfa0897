"""Output sinks: keyed targets, CSV exports, remote receivers and the audit trail."""
