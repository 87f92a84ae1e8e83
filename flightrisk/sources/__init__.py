"""Readers and writers: raw exports, tables, and the result store."""
