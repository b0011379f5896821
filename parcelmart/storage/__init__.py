"""Parquet layouts on shared storage that make reruns and restarts safe."""
