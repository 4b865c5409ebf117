"""Readers for the record tables and for landed CSV files."""
