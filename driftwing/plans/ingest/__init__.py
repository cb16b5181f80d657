"""Ingest raw files into staging tables: pairing, merging, parsing and per-file derivations."""
