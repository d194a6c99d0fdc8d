"""Readers and writers: CSV exports, JDBC tables, message topics and generated series."""
