"""Readers and writers: raw line tables, plain text exports and report folders."""
