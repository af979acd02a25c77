"""Readers for tables, stored files, text lines, CSV and the JSON event log."""
