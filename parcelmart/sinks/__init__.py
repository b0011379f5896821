"""Sinks that publish to relational databases over JDBC or as bulk load files."""
