"""Readers and writers: feeds, JSON archives, Parquet tables and text reports."""
