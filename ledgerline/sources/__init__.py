"""Readers and writers: landing tables, landing CSV files, bronze snapshots, the lake and sinks."""
