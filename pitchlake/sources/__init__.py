"""Readers and writers: landed tables, snapshot files, CSV and JDBC copies, stored tables."""
