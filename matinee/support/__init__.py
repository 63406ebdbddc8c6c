"""Spark utilities for file system access, scratch storage, size estimation and concurrent jobs."""
