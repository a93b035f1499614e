"""Readers and writers for Parquet tables, CSV folders, whole files and updatable tables."""
