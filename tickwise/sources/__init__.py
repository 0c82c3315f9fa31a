"""Readers of the archive tables and CSV files, and writers of published outputs."""
