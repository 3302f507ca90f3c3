"""Readers and writers: declared-schema table scans, file scans and sinks."""
