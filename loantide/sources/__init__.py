"""Readers and writers for Parquet tables, raw text files and the lender's database."""
