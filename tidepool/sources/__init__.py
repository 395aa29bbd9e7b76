"""Readers: raw tables, text, access logs, landed CSV files and message topics."""
