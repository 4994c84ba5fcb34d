"""Readers: catalog tables, files in any Spark format, delimited text, JSON lines, tar.gz archives."""
