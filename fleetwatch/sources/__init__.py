"""Readers: stored Parquet tables and landed headerless text logs."""
