"""Readers and writers: input tables, messages, CSV files, drift log, catalog records."""
