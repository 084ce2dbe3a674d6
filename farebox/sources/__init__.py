"""Readers and writers: trip tables, lake folders, summary CSV files."""
