"""Readers: text lines, delimited and JSON records, catalog tables, JDBC."""
