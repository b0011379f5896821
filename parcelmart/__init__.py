"""A delivery company's data warehouse on Spark: raw zone, staging, star schema, marts and reports."""
