"""Readers and writers for input tables, raw files, archives and job-managed tables."""
