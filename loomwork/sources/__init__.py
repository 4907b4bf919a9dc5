"""Readers and writers: delimited files, JDBC tables, incremental loads and merges."""
