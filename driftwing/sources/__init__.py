"""Readers for Parquet tables, text directories, file listings, configuration and bottle sheets."""
