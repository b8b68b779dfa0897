"""Sync a web shop's database to a CRM with Spark."""
