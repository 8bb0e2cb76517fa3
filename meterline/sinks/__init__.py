"""Writers: hour-partitioned Parquet tables and JDBC tables."""
