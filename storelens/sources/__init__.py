"""Readers and writers: raw text feeds, JDBC tables and shop-partitioned Parquet."""
