"""Readers for the raw exports, and the versioned Parquet tables that jobs write."""
