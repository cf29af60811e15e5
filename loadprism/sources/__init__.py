"""Readers and writers for Parquet folders, SQL dumps, databases, the run store and exports."""
