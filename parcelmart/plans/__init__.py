"""DataFrame transformations that define the staging layer, star schema, marts and dashboard."""
