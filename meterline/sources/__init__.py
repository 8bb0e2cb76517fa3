"""Readers: the table folder, the hourly archive, record streams and JDBC."""
