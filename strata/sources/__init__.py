"""Readers and writers: stored tables, landed CSV / JSON files, JDBC and source specs."""
