"""Readers for the shop tables and supplementary input files."""
