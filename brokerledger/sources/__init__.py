"""Readers and writers: statement tables and texts, CSV files, JDBC."""
