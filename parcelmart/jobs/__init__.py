"""Batch jobs. Each reads the previous job's output and is safe to rerun."""
