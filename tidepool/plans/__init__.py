"""Batch analytics jobs.  Each job reads the raw tables from a folder given as an argument."""
