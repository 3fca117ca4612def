"""Readers and writers: Parquet tables, CSV text extracts, staging and exports."""
