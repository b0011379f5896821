"""Entity and table definitions that drive the rest of the pipeline."""
