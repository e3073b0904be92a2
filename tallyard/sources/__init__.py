"""Readers and writers: input datasets, keyed logs, stored tables, CSV and JSON files."""
