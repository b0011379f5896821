"""Readers for the source systems: extract tables, CSV files, JSON documents and databases."""
