"""Data quality checks on sources, staging and marts."""
