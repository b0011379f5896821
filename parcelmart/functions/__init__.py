"""Scalar helpers that take and return Spark SQL expressions, so they run in generated JVM code."""
